"""Token counts at every prefix of a text, for byte-level BPE vocabularies.

A byte-pair encoding has one property that makes prefixes cheap: a sequence of
tokens is the encoding of its text exactly if every two neighbours are. So the
last token of a prefix is the one token that ends there and stands next to the last
token of the shorter prefix; its count is that prefix's count plus one.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.llm.work import with_batch_columns

# The pre-tokenizer's split pattern; merges never cross its pieces.
_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
_JOINED = f"{_SHORT}| ?(?:{_WORD})"
PIECES = regex.compile(rf"{_JOINED}|\s+(?!\S)|\s+")
# The same, with several blanks and what follows them in one: a text that ends among them has
# them as one piece, and a longer one does not.
UNITS = regex.compile(rf"{_JOINED}|\s+(?: (?:{_WORD})|[^\S ](?:{_SHORT}|{_WORD}))|\s+")
BLANKS = regex.compile(r"\s*")
_MEMO = 800_000  # short units remembered by each worker
_SHORT_UNIT = 40
_CONTRACTED = frozenset(("'re", "'ve", "'ll"))
_NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of every prefix, from a byte-level BPE ``.json`` vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.rank = dict.fromkeys((bytes([b]) for b in range(256)), -1)
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            if self.rank.setdefault(left + right, rank) == rank:
                self.halves[left + right] = left, right
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") \
            if special else None
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._known = _Steps(self)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that stand at one end of a token while it is merged, each with the
        ranks of the merges that make it and that use it up."""
        if (found := self._edges.get((token, side))) is None:
            found, part, used = [], token, _NEVER
            while True:
                found.append((part, self.rank[part], used))
                if part not in self.halves:
                    break
                used, part = self.rank[part], self.halves[part][side]
            self._edges[token, side] = found
        return found

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """True if the encoding of ``left + right`` is these two tokens.

        It is not if some merge across the border comes first, while both of its halves exist.
        Equal merges run from left to right.
        """
        if (known := self._pairs.get((left, right))) is None:
            known = not any(
                made_a <= used_b and made_b < used_a and merge < used_a and merge <= used_b
                for a, made_a, used_a in self._edge(left, 1)
                for b, made_b, used_b in self._edge(right, 0)
                if (merge := self.rank.get(a + b)) is not None)
            if len(self._pairs) >= 2 * _MEMO:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def _byte_prefixes(self, piece: bytes) -> list[int]:
        """The token count of each prefix of one piece, from 0 bytes on."""
        counts, last, rank, pairs = [0], [b""], self.rank, self._pairs
        # Only one token can be the last, so the order of the search is free. A short piece is
        # often one token, or nearly; in a long one, tokens are short against what comes before.
        short = len(piece) <= _SHORT_UNIT
        for end in range(1, len(piece) + 1):
            for start in range(end) if short else range(end - 1, -1, -1):
                token = piece[start:end]
                if token in rank and (not start or (
                        known if (known := pairs.get((last[start], token))) is not None
                        else self.neighbours(last[start], token))):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _prefixes(self, piece: str) -> list[int]:
        """The token count of each prefix of one piece, by character, from 0 on."""
        counts = self._byte_prefixes(piece.encode())
        if piece in _CONTRACTED:  # cut short, the quote is a piece of its own
            return [0, 1, 2, counts[3]]
        if piece.isascii():
            return counts
        return [0, *(counts[e] for e in accumulate(len(c.encode()) for c in piece))]

    def unit_steps(self, unit: str) -> bytes:
        """By how much each character of a match of ``UNITS`` changes the token count."""
        *blank, piece = PIECES.findall(unit) if unit[:2].isspace() else [unit]
        counts = self._prefixes(piece)
        if blank:
            before = sum(self._prefixes(b)[-1] for b in blank)
            run = BLANKS.match(unit).end()
            counts = self._prefixes(unit[:run]) + [before + n for n in counts[run - len(unit):]]
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _plain_steps(self, text: str) -> bytes:
        return b"".join(map(self._known.__getitem__, UNITS.findall(text)))

    def steps(self, text: str) -> bytes:
        """By how much each character changes the token count, as signed bytes.

        Tokens have at most 128 bytes, so a change always fits.
        """
        if not (self.special and self.special.search(text)):
            return self._plain_steps(text)
        parts = self.special.split(text)
        found = []
        for plain, special in zip(parts[::2], parts[1::2]):
            # Until it is complete, a special token is ordinary text.
            steps = self._plain_steps(plain + special[:-1])
            partial = int(np.frombuffer(steps, np.int8)[len(plain):].sum())
            found += [steps, array("b", [1 - partial]).tobytes()]
        return b"".join([*found, self._plain_steps(parts[-1])])


class _Steps(dict):
    """The steps of short units, which recur; those of long ones are computed each time."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, unit: str) -> bytes:
        steps = self.counter.unit_steps(unit)
        if len(unit) <= _SHORT_UNIT:
            if len(self) >= _MEMO:
                self.clear()
            self[unit] = steps
        return steps


def prefix_counts(steps: bytes) -> np.ndarray:
    """The token count of each prefix of a text, from the empty one on."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_fit(counts: np.ndarray, limit: int) -> int:
    """The length of the longest prefix that has at most ``limit`` tokens."""
    return int(np.flatnonzero(counts <= limit)[-1])


@lru_cache(maxsize=2)
def counter_for(path: str) -> PrefixCounter:
    """One counter for each worker and vocabulary."""
    return PrefixCounter(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512,
                 text: str = "text") -> DataFrame:
    """``docs`` plus ``n_bytes``, ``n_tokens``, ``over_limit``, ``fit_chars`` and ``token_steps``.

    ``fit_chars`` is the length of the longest prefix with at most ``limit`` tokens, where a text
    has to be cut to fit. ``token_steps`` has one signed byte for each character: the change that
    it makes to the token count. :func:`fit_tokens` answers later questions from it.

    Special tokens written out in a text count as one token. A null text counts as an empty one; the
    whole of a long text is counted. An empty table gives an empty result, and repeated rows get equal
    ones. An input column with the name of a new one is replaced.
    """
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("fit_chars", T.LongType()),
                           T.StructField("token_steps", T.BinaryType())])

    def compute(batch: pa.RecordBatch) -> list:
        counter = counter_for(vocabulary_path)
        totals, fits, steps = [], [], []
        for value in batch.column(text):
            steps.append(counter.steps(value.as_py() or ""))
            counts = prefix_counts(steps[-1])
            totals.append(int(counts[-1]))
            fits.append(longest_fit(counts, limit))
        return [totals, fits, steps]

    return with_batch_columns(docs, fields, compute).withColumns({
        "n_bytes": F.octet_length(F.coalesce(text, F.lit(""))).cast("long"),
        "over_limit": F.col("n_tokens") > limit})


def fit_tokens(counted: DataFrame, limit: int) -> DataFrame:
    """A result of :func:`count_tokens` with ``over_limit`` and ``fit_chars`` for another limit.

    Neither texts nor vocabulary are read again.
    """
    def compute(batch: pa.RecordBatch) -> list:
        return [[longest_fit(prefix_counts(s.as_py()), limit) for s in batch.column("token_steps")]]

    fields = T.StructType([T.StructField("fit_chars", T.LongType())])
    return with_batch_columns(counted, fields, compute).withColumn("over_limit", F.col("n_tokens") > limit)
