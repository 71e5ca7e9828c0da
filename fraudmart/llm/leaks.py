"""Benchmark items inside documents, found in a latent space of weighted terms.

Documents are cut into overlapping passages. Passages and benchmark items become
TF-IDF vectors over the items' telling words. A randomised singular value
decomposition, summed up over all passages, gives the latent space in which items
look for passages by cosine. The longest common subsequence of words and a check of
the item's answer, where it is known, then confirm each find, so a paraphrase with other words in
between is found and a text on the same subject is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.llm.words import Block, blocks, byte_table, span_hashes, spans
from fraudmart.llm.work import with_batch_columns

_STEP = 20       # words between the starts of passages, each of twice this length
_TERMS = 16      # telling words of an item at most: the rarer half of its words
_LEAST = 3       # telling words in a passage worth looking at
_PART = 16       # columns of the decomposition that are summed up together
_GAPS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class _Words(NamedTuple):
    """Word hashes of a block and where each row's words begin."""
    hashes: np.ndarray
    bounds: np.ndarray


def _words(block: Block) -> _Words:
    """Runs of letters and digits; characters of three bytes or more, as in scripts without blanks,
    are words of their own."""
    wide = np.flatnonzero(block.data >= 0xE0)
    starts, ends = spans(block, _GAPS)
    if len(wide):
        after = wide + 3 + (block.data[wide] >= 0xF0)
        run = np.searchsorted(starts, wide, side="right") - 1
        after = after[after < ends[run]]
        starts, ends = np.union1d(starts, np.union1d(wide, after)), np.union1d(ends, np.union1d(wide, after))
        ends = ends[np.searchsorted(ends, starts, side="right")]
    return _Words(span_hashes(block.data, starts, ends), np.searchsorted(starts, block.bounds))


def _read(texts: pa.Array) -> Iterator[tuple[Block, _Words]]:
    for block in blocks(pc.utf8_lower(texts)):
        yield block, _words(block)


def _places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in the sorted array ``known``, and where there."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = np.flatnonzero(known[at] == values)
    return hit, at[hit]


class _Passages(NamedTuple):
    """Telling words in passages: passage, term and count, by passage; and each one's first word."""
    passage: np.ndarray
    term: np.ndarray
    times: np.ndarray
    starts: np.ndarray


def _tiles(words: _Words) -> np.ndarray:
    """The number of each row's first tile of ``_STEP`` words; one tile more ends each row."""
    return np.concatenate([[0], np.cumsum(-(-np.diff(words.bounds) // _STEP) + 1)])


def _passages(words: _Words, known: np.ndarray) -> _Passages:
    """Passages with at least ``_LEAST`` different telling words."""
    hit, term = _places(words.hashes, known)
    tiles = _tiles(words)
    row = np.searchsorted(words.bounds, hit, side="right") - 1
    tile = tiles[row] + (hit - words.bounds[row]) // _STEP
    # A tile belongs to the passage it starts and to the one before, within its row.
    second = tile > tiles[row]
    cell = np.concatenate([tile, tile[second] - 1]) * len(known) + np.concatenate([term, term[second]])
    cell, times = np.unique(cell, return_counts=True)
    passage, term = np.divmod(cell, len(known))
    _, back, terms = np.unique(passage, return_inverse=True, return_counts=True)
    enough = terms[back] >= _LEAST
    passage, term, times = passage[enough], term[enough], times[enough]
    found, passage = np.unique(passage, return_inverse=True)
    row = np.searchsorted(tiles, found, side="right") - 1
    return _Passages(passage, term, times, words.bounds[row] + (found - tiles[row]) * _STEP)


def _summed(passages: _Passages, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Each passage's TF-IDF vector, of length 1, times ``matrix``."""
    if not len(passages.term):
        return np.zeros((0, matrix.shape[1]))
    first = np.flatnonzero(np.diff(passages.passage, prepend=-1))
    value = (passages.times * weights[passages.term]).astype(matrix.dtype)
    norm = np.sqrt(np.add.reduceat(value ** 2, first))
    return np.add.reduceat(value[:, None] * matrix[passages.term], first) / norm[:, None]


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each entry of ``a``."""
    masks: dict[int, int] = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        match = row & masks.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _each(docs: DataFrame, text: str, make: Callable[[_Words], Iterator[dict]], schema: str) -> DataFrame:
    """What ``make`` yields for all blocks of texts, summed up in each task by ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, words in _read(batch.column(0)):
                part = make(words)
                total = part if total is None else total + part
        if total is not None:
            for at in range(0, total.shape[1], _PART):
                part = total[:, at:at + _PART]
                used = np.flatnonzero(part.any(1))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    {"row": used, "part": at, "sums": list(part[used])}), preserve_index=False)

    return docs.select(text).mapInArrow(run, schema)


def _total(docs: DataFrame, text: str, make: Callable[[_Words], np.ndarray],
           shape: tuple[int, int]) -> np.ndarray:
    """The sum over all documents of the matrices that ``make`` gives for blocks of them."""
    parts = _each(docs, text, make, "row long, part long, sums array<double>")
    sums = parts.groupBy("row", "part").agg(F.array(*[
        F.sum(F.get("sums", F.lit(i))) for i in range(min(_PART, shape[1]))]).alias("sums")).toPandas()
    total = np.zeros(shape)
    for row, part, values in zip(sums["row"], sums["part"], sums["sums"]):
        width = min(_PART, shape[1] - part)
        total[row, part:part + width] = values[:width]
    return total


class _Part(NamedTuple):
    """A part of a benchmark item that is searched for, with the words of the whole item."""
    name: int | None
    part: list[int]
    words: list[int]
    answer: set[int]


def _parts(name: int | None, words: list[int], answer: set[int]) -> list[_Part]:
    """Parts as long as a passage, so that each has telling words enough to be found."""
    cuts = [*range(0, max(len(words) - _STEP, 1), 2 * _STEP)]
    return [_Part(name, words[a:b], words, answer) for a, b in zip(cuts, [*cuts[1:], len(words)])]


def _verbatim(words: _Words, items: dict[int, list[_Part]]) -> Iterator[tuple[int, _Part]]:
    """Rows that hold an item with too few different words to have telling ones, word for word."""
    hashes = words.hashes
    for length, short in items.items():
        first = {item.words[0] for item in short}
        places = np.flatnonzero(np.isin(hashes[:max(len(hashes) - length + 1, 0)],
                                        np.array(list(first), np.uint64)))
        for item in short:
            at = places
            for i, word in enumerate(item.words):
                at = at[hashes[at + i] == np.uint64(word)]
            row = np.searchsorted(words.bounds, at, side="right") - 1
            for r, place in zip(row.tolist(), at.tolist()):
                near = hashes[max(words.bounds[r], place - 2 * _STEP):
                              min(words.bounds[r + 1], place + length + 2 * _STEP)]
                if place + length <= words.bounds[r + 1] and \
                        2 * len(item.answer & set(near.tolist())) >= len(item.answer):
                    yield r, item


class _Items(NamedTuple):
    """Benchmark items ready for the search."""
    names: list[int | None]
    words: list[list[int]]       # word hashes
    answers: list[set[int]]
    known: np.ndarray            # sorted hashes of all telling words
    weights: np.ndarray          # their inverse document frequencies
    space: np.ndarray            # telling words x latent dimensions
    vectors: np.ndarray          # items x latent dimensions, of length 1


def _hashes(values: list[str | None]) -> list[list[int]]:
    return [part.tolist() for _, w in _read(pa.array(values, pa.string()))
            for part in np.split(w.hashes, w.bounds[1:-1])]


def _latent(docs: DataFrame, text: str, items: list[_Part]) -> _Items | None:
    names, words = [i.name for i in items], [i.part for i in items]
    every = np.unique(np.array([x for w in words for x in w], np.uint64))
    if not len(every):
        return None

    def frequencies(part: _Words) -> np.ndarray:
        hit, term = _places(part.hashes, every)
        tiles = _tiles(part)
        row = np.searchsorted(part.bounds, hit, side="right") - 1
        cells = np.unique((tiles[row] + (hit - part.bounds[row]) // _STEP) * len(every) + term)
        return np.append(np.bincount(cells % len(every), minlength=len(every)),
                         tiles[-1])[:, None].astype(float)

    found = _total(docs, text, frequencies, (len(every) + 1, 1))[:, 0]
    rarity = dict(zip(every.tolist(), np.log((found[-1] + 2) / (found[:-1] + 1)).tolist()))
    telling = [sorted(set(w), key=lambda x: (-rarity[x], x))
               [:min(_TERMS, max(_LEAST + 1, len(set(w)) // 2))] for w in words]
    known = np.unique(np.array([x for t in telling for x in t], np.uint64))
    weights = np.array([rarity[x] for x in known.tolist()])

    matrix = np.zeros((len(names), len(known)))
    for i, (w, t) in enumerate(zip(words, telling)):
        own = np.searchsorted(known, np.array(t, np.uint64))
        matrix[i, own] = [weights[j] * w.count(x) for j, x in zip(own, t)]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    # One pass of the randomised decomposition: the corpus' term products times a random
    # matrix. The items themselves take part with the weight of all passages, so that each
    # keeps a direction of its own.
    rank = min(len(known), len(names) + 32)
    sketch = np.random.default_rng(1).standard_normal((len(known), rank), np.float32)

    def product(part: _Words) -> np.ndarray:
        passages = _passages(part, known)
        seen = _summed(passages, weights, sketch)
        total = np.zeros(sketch.shape)
        if len(seen):
            first = np.flatnonzero(np.diff(passages.passage, prepend=-1))
            value = passages.times * weights[passages.term]
            value = (value / np.sqrt(np.add.reduceat(value ** 2, first))[passages.passage]).astype(
                np.float32)
            order = np.argsort(passages.term, kind="stable")
            begins = np.flatnonzero(np.diff(passages.term[order], prepend=-1))
            total[passages.term[order][begins]] = np.add.reduceat(
                value[order, None] * seen[passages.passage[order]], begins)
        return total

    corpus = _total(docs, text, product, sketch.shape)
    energy = max(float(np.sum(sketch * corpus)) / rank, 1.0)
    image = corpus + energy * matrix.T @ (matrix @ sketch)
    core = sketch.T @ image
    values, turn = np.linalg.eigh((core + core.T) / 2)
    strong = values > 1e-9 * values.max()
    space = np.linalg.svd(image @ turn[:, strong] / np.sqrt(values[strong]), full_matrices=False)[0]
    vectors = matrix @ space
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return _Items(names, [i.words for i in items], [i.answer for i in items], known, weights, space.astype(np.float32),
                  vectors.astype(np.float32))


def _search(block: Block, words: _Words, items: _Items, cosine: float, overlap: float) -> list[dict]:
    """For each row of the block, the items found there and the share of each that matches."""
    found: list[dict] = [{} for _ in range(block.rows)]
    passages = _passages(words, items.known)
    seen = _summed(passages, items.weights, items.space)
    length = np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-12)
    for passage, i in np.argwhere(seen @ items.vectors.T / length >= cosine):
        start = passages.starts[passage]
        row = int(np.searchsorted(words.bounds, start, side="right")) - 1
        item, name = items.words[i], items.names[i]
        if found[row].get(name, 0) == 1:
            continue
        region = words.hashes[max(words.bounds[row], start - len(item)):
                              min(words.bounds[row + 1], start + 2 * _STEP + len(item))].tolist()
        share = common_length(item, region) / len(item)
        if share >= overlap and 2 * len(items.answers[i] & set(region)) >= len(items.answers[i]):
            found[row][name] = max(share, found[row].get(name, 0))
    return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", answer: str | None = None, cosine: float = 0.4,
               overlap: float = 0.6, items_at_once: int = 500) -> DataFrame:
    """``docs`` plus ``leaks``, an array of the benchmark items in the text and their ``overlap``.

    An item is found if a passage near a part of it in the latent space holds, in order, at least the
    share ``overlap`` of the item's words, and half of the words of its answer, if an ``answer`` column
    gives one. Items with fewer than three different words are found word for word only. Upper case
    and punctuation don't matter, and in scripts without blanks each character is a word.

    The benchmark is searched in groups of ``items_at_once`` parts of up to 60 words; every group reads
    all documents. Items without words are never found, nor is anything in a null text. Texts may be
    of any length, and repeated rows get equal results. An input column named ``leaks`` is replaced.
    """
    chosen = benchmark.select(F.col(item).cast("long"), F.col(item_text),
                              F.col(answer) if answer else F.lit(None).cast("string"))
    rows = sorted((tuple(r) for r in chosen.where(F.col(item_text).isNotNull()).toLocalIterator()),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    named = list(zip([r[0] for r in rows], _hashes([r[1] for r in rows]),
                     map(set, _hashes([r[2] for r in rows]))))
    telling, short = [], {}
    for item in named:
        if len(set(item[1])) >= _LEAST:
            telling += _parts(*item)
        elif item[1]:
            short.setdefault(len(item[1]), []).append(_Part(item[0], item[1], item[1], item[2]))
    parts = [_latent(docs, text, telling[at:at + items_at_once])
             for at in range(0, len(telling), items_at_once)]

    def compute(batch: pa.RecordBatch) -> list:
        leaks: list[list[dict]] = []
        for block, words in _read(batch.column(text)):
            rows = [{} for _ in range(block.rows)]
            for items in filter(None, parts):
                for row, found in zip(rows, _search(block, words, items, cosine, overlap)):
                    row.update({name: max(share, row.get(name, 0)) for name, share in found.items()})
            for row, item in _verbatim(words, short):
                rows[row][item.name] = 1.0
            leaks += [[{"item_id": i, "overlap": s} for i, s in r.items()] for r in rows]
        return [leaks]

    kind = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()),
                                     T.StructField("overlap", T.DoubleType())]))
    return with_batch_columns(docs, T.StructType([T.StructField("leaks", kind)]), compute)
