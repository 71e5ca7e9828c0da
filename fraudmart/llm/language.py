"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass
over its bytes adds up. Expectation maximisation fits the pieces the same way.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.llm.words import BLANKS, blocks, span_hashes, spans
from fraudmart.llm.work import settled, with_batch_columns

_LONGEST_WORD = 24   # bytes; a longer one, as in scripts without blanks, is taken in runs
_RUN = 8             # characters of such a run, 32 bytes at most
_LONGEST_PIECE = 33  # bytes; a run and the blank before it
_SLICE = 8192        # words that one forward pass covers


@lru_cache(maxsize=2)
def pieces(path: str) -> np.ndarray:
    """Sorted hashes of the short pieces of a rank file, all single bytes among them."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    tokens = sorted(t for t in tokens | {bytes([b]) for b in range(256)} if len(t) <= _LONGEST_PIECE)
    ends = np.cumsum([len(t) for t in tokens])
    starts = ends - [len(t) for t in tokens]
    return np.sort(span_hashes(np.frombuffer(b"".join(tokens), np.uint8), starts, ends))


def in_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words at these places, long ones cut into runs of whole characters."""
    if not len(starts) or (ends - starts).max() <= _LONGEST_WORD:
        return starts, ends
    places = np.flatnonzero((data & 0xC0) != 0x80)
    word = np.searchsorted(starts, places, side="right") - 1
    inside = (word >= 0) & (places < ends[word])
    places, word = places[inside], word[inside]
    nth = np.arange(len(places)) - np.searchsorted(word, word)
    first = np.where((ends - starts)[word] > _LONGEST_WORD, nth % _RUN == 0, nth == 0)
    begins, word = places[first], word[first]
    return begins, np.minimum(np.append(begins[1:], ends[-1]), ends[word])


class Lattice:
    """All pieces of the vocabulary in each of some words, by their places.

    A word starts with a blank, as pieces at the start of a word do.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: np.ndarray):
        self.lengths = ends - starts + 1
        width = int(self.lengths.max(initial=1))
        places = starts[:, None] + np.arange(-1, width - 1)
        text = np.where(places < ends[:, None], data[np.clip(places, 0, max(len(data) - 1, 0))], 0)
        text[:, 0] = 32
        flat, first = text.ravel(), np.arange(len(starts)) * width
        self.edges = []
        for end in range(1, width + 1):
            rows = np.flatnonzero(self.lengths >= end)
            for start in range(max(0, end - _LONGEST_PIECE), end):
                self.edges.append((start, end, rows))
        # One hashing pass for all spans of all words.
        all_starts = np.concatenate([first[r] + s for s, _, r in self.edges])
        all_ends = np.concatenate([first[r] + e for _, e, r in self.edges])
        hashes = span_hashes(flat, all_starts, all_ends)
        found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[found] == hashes
        at, edges = 0, []
        for start, end, rows in self.edges:
            own = slice(at, at + len(rows))
            at += len(rows)
            edges.append((start, end, rows[hit[own]], found[own][hit[own]]))
        self.edges, self.width = edges, width

    def forward(self, chance) -> np.ndarray:
        """Summed probability of each prefix of each word; ``chance(rows, pieces)``."""
        one = chance(np.zeros(1, int), np.zeros(1, int))
        sums = np.zeros((self.width + 1, len(self.lengths), *one.shape[1:]))
        sums[0] = 1
        for start, end, rows, found in self.edges:
            sums[end, rows] += sums[start, rows] * chance(rows, found)
        return sums

    def expected(self, chance, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, pieces and how often each piece is expected in ``counts`` of the words."""
        sums = self.forward(chance)
        every = np.arange(len(self.lengths))
        behind = np.zeros_like(sums)
        behind[self.lengths, every] = counts / sums[self.lengths, every]
        for start, end, rows, found in reversed(self.edges):
            share = chance(rows, found) * behind[end, rows]
            yield rows, found, share * sums[start, rows]
            behind[start, rows] += share


def fit(labelled: DataFrame, vocabulary_path: str, per_language: int = 2000, rounds: int = 3,
        key: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, in order, and the probability of each piece (rows) in each of them.

    The fit takes about ``per_language`` labelled documents of each language, chosen by a hash of
    their keys; this bounds its cost at any corpus size. Rows without a language or text are left
    out. The result has one number for each piece and language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    found = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(found)
    if not languages:
        return [], np.zeros((len(pieces(vocabulary_path)), 0))
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1.0, per_language / found[name]))]), F.col(lang))
    words = settled(
        rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
        .select(F.array_position(F.array(*map(F.lit, languages)), F.col(lang)).cast("int").alias("l"),
                F.explode(F.split(F.lower(text), r"[\x20\x09-\x0D]+")).alias("word"))
        .select("l", F.explode(F.when(F.octet_length("word") <= _LONGEST_WORD, F.array("word")).otherwise(
            F.regexp_extract_all("word", F.lit(f"(?s).{{1,{_RUN}}}"), F.lit(0)))).alias("word"))
        .where("word <> ''").groupBy("l", "word").count(),
        "language-words")

    known = len(pieces(vocabulary_path))
    model = np.full((known, len(languages)), 1 / known)
    for _ in range(rounds):
        def expect(frames: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            total = np.zeros(model.size)
            for frame in frames:
                for at in range(0, len(frame), _SLICE):
                    part = frame.iloc[at:at + _SLICE]
                    encoded = [w.encode() for w in part["word"]]
                    ends = np.cumsum([len(w) for w in encoded])
                    starts = np.concatenate([[0], ends[:-1]])
                    own = part["l"].to_numpy() - 1
                    lattice = Lattice(np.frombuffer(b"".join(encoded), np.uint8), starts, ends,
                                      pieces(vocabulary_path))
                    for rows, found, times in lattice.expected(
                            lambda r, p: model[p, own[r]], part["count"].to_numpy(float)):
                        total += np.bincount(found * model.shape[1] + own[rows], times, model.size)
            used = np.flatnonzero(total)
            yield pd.DataFrame({"cell": used, "times": total[used]})

        sums = words.mapInPandas(expect, "cell long, times double").groupBy("cell").agg(
            F.sum("times").alias("times")).toPandas()
        counts = np.full(model.size, 0.01)
        counts[sums["cell"]] += sums["times"]
        model = counts.reshape(model.shape)
        model /= model.sum(0)
    return languages, model


def identify(docs: DataFrame, languages: list[str], model: np.ndarray, vocabulary_path: str,
             text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, from the whole of each text.

    ``score`` is the share of the best language in the summed probabilities of all. A text that
    is null or has no letter gets ``und`` and score 0, as every text does if no language was
    learned. Ties go to the first language in order.
    """
    def score(block) -> tuple[np.ndarray, np.ndarray]:
        known = pieces(vocabulary_path)
        starts, ends = spans(block, BLANKS)
        starts, ends = in_runs(block.data, starts, ends)
        _, first, word = np.unique(span_hashes(block.data, starts, ends),
                                   return_index=True, return_inverse=True)
        order = np.argsort((ends - starts)[first], kind="stable")
        logs = np.zeros((len(first), len(languages)))
        for at in range(0, len(order), _SLICE):
            own = order[at:at + _SLICE]
            lattice = Lattice(block.data, starts[first[own]], ends[first[own]], known)
            sums = lattice.forward(lambda _, found: model[found])
            logs[own] = np.log(sums[lattice.lengths, np.arange(len(own))])
        rows = block.row_of(starts)
        total = np.stack([np.bincount(rows, logs[word, i], block.rows)
                          for i in range(len(languages))], 1)
        best = total.argmax(1)
        return best, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)

    def compute(batch: pa.RecordBatch) -> list:
        if not languages:
            return [["und"] * len(batch), [0.0] * len(batch)]
        found = [score(b) for b in blocks(pc.utf8_lower(batch.column(text)))]
        best = np.concatenate([f[0] for f in found]) if found else np.zeros(0, int)
        return [[languages[i] for i in best], np.concatenate([f[1] for f in found]) if found else []]

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    scored = with_batch_columns(docs.withColumn("_lettered", lettered), T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]), compute)
    return scored.withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise("und"),
        "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0)}).drop("_lettered")
