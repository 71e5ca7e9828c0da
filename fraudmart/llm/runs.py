"""Periodic runs of words: phrases that a text repeats over and over without a break.

The words of a text get a suffix array. Its intervals of equal prefixes form a tree, which is
closed from the deepest interval up. Every open interval keeps the places of its prefix in
classes by the word to their left. Two places from different classes and different branches are
a maximal pair: their common words can be extended neither way. If the pair is close enough for
the distance to fit several times into the common words, it spans exactly one run, from the first
place to the end of the common words at the second.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fraudmart.llm.words import BLANKS, Block, blocks, mix, span_hashes, spans
from fraudmart.llm.work import with_batch_columns


class Run(NamedTuple):
    """``length`` words from word number ``start`` that repeat every ``period`` words."""
    start: int
    length: int
    period: int


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in their order, and how many symbols each shares with the next one.

    The last symbol must occur only once. Prefixes of 1, 2, 4, ... symbols are ranked in turn.
    """
    n, step = len(symbols), 1
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        same = np.flatnonzero(ranks[level][a] == ranks[level][b])
        for at in (a, b, shared):
            at[same] += 1 << level
    return order, shared


class _Places:
    """Where a prefix stands: all places in order, and those of each left word."""

    def __init__(self, place: int, left: int):
        self.all, self.classes = [place], {left: [place]}

    def near(self, place: int, left: int, reach: int) -> list[int]:
        """Places within ``reach`` of this one that have another left word."""
        first, last = bisect_left(self.all, place - reach), bisect_right(self.all, place + reach)
        if last - first <= len(self.classes):
            own = self.classes.get(left, ())
            return [p for p in self.all[first:last]
                    if (at := bisect_left(own, p)) == len(own) or own[at] != p]
        return [p for word, places in self.classes.items() if word != left
                for p in places[bisect_left(places, place - reach):bisect_right(places, place + reach)]]

    def take(self, other: _Places) -> None:
        for left, places in other.classes.items():
            mine = self.classes.setdefault(left, [])
            for p in places:
                insort(mine, p)
                insort(self.all, p)


def maximal_pairs(symbols: np.ndarray, least: int, repeats: int) -> dict[tuple[int, int], int]:
    """The smallest distance of the maximal pairs that span each (start, length).

    Pairs count if they share at least ``least`` symbols, and ``repeats - 1`` times their distance.
    """
    order, shared = suffix_array(symbols)
    lefts = np.concatenate([[-1], symbols[:-1]]).tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(a: _Places, b: _Places, depth: int) -> _Places:
        large, small = (a, b) if len(a.all) >= len(b.all) else (b, a)
        for left, places in small.classes.items():
            for i in places:
                for j in large.near(i, left, depth // (repeats - 1)):
                    span = min(i, j), depth + abs(i - j)
                    found[span] = min(abs(i - j), found.get(span, abs(i - j)))
        large.take(small)
        return large

    # Only stretches of the array with common prefixes of the least depth hold intervals to open.
    deep = np.flatnonzero(shared >= least)
    ends = np.union1d(deep, deep + 1)
    open_: list[tuple[int, _Places]] = []
    for suffix, below in zip(order[ends].tolist(), np.append(shared, 0)[ends].tolist()):
        places = _Places(suffix, lefts[suffix])
        while open_ and open_[-1][0] >= max(below, least):
            depth, before = open_.pop()
            places = joined(before, places, depth)
        if below >= least:
            open_.append((below, places))
        else:
            open_.clear()
    return found


def runs_of(block: Block, length: int, repeats: int) -> list[list[Run]]:
    """The runs of each row, by start and period."""
    starts, ends = spans(block, BLANKS)
    rows = block.row_of(starts)
    words = span_hashes(block.data, starts, ends) + mix(rows.astype(np.uint64))
    found: list[list[Run]] = [[] for _ in range(block.rows)]
    least = min(max(length - q, (repeats - 1) * q) for q in range(1, length + 1))
    if len(words) < least:
        return found

    # A row in which no `least` words come twice has no run.
    windows = np.zeros(len(words) - least + 1, np.uint64)
    for i in range(least):
        windows = mix(windows + words[i:len(words) - least + 1 + i])
    _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
    some = np.unique(rows[:len(windows)][times[back] > 1])
    chosen = np.flatnonzero(np.isin(rows, some))
    if not len(chosen):
        return found

    # A symbol of its own ends each row, so that no common prefix reaches into the next one.
    last = np.flatnonzero(np.diff(rows[chosen], append=-1))
    symbols = np.insert(np.unique(words[chosen], return_inverse=True)[1], last + 1,
                        len(chosen) + np.arange(len(last)))
    begins = np.concatenate([[0], last[:-1] + 1]) + np.arange(len(last))
    pairs = maximal_pairs(symbols, least, repeats)
    if pairs:
        at = np.searchsorted(begins, [start for start, _ in pairs], side="right") - 1
        row, first = rows[chosen][last][at].tolist(), begins[at].tolist()
        for (start, size), period, r, f in zip(pairs, pairs.values(), row, first):
            if size >= length:
                found[r].append(Run(start - f, size, period))
    for runs in found:
        runs.sort(key=lambda run: (run.start, run.period))
    return found


def collapsed(text: bytes, runs: list[Run]) -> bytes:
    """The words of a text with each run cut to its first period, joined by blanks."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        gone[run.start + run.period] += 1
        gone[run.start + run.length] -= 1
    return b" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g] if runs else words)


def with_runs(docs: DataFrame, length: int = 6, repeats: int = 4, text: str = "text") -> DataFrame:
    """``docs`` plus ``runs`` and ``collapsed``.

    A run is a stretch of at least ``length`` words that repeats every ``period`` words, holds its
    period ``repeats`` times or more (at least 2), and can't be made longer. ``period`` is the
    smallest possible. ``runs`` has their ``start``, ``length`` and ``period`` in words, by start and
    period; ``collapsed`` is the text without the words that follow a run's first period.

    Words are runs of characters without ASCII blanks. A null or blank text has no runs and
    collapses to an empty one. Texts are judged alone, so repeated rows get equal results, and an
    empty table gives an empty one. A text of any length is searched whole; memory grows in line
    with it. Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        found = [runs for block in blocks(texts) for runs in runs_of(block, length, repeats)]
        short = [collapsed(t.as_py(), runs) for t, runs in zip(texts.cast(pa.large_binary()), found)]
        return [[[run._asdict() for run in runs] for runs in found],
                pa.array(short, pa.large_binary()).cast(pa.large_string())]

    kind = T.StructType([T.StructField(name, T.LongType()) for name in Run._fields])
    return with_batch_columns(docs, T.StructType([
        T.StructField("runs", T.ArrayType(kind)), T.StructField("collapsed", T.StringType())]), compute)
