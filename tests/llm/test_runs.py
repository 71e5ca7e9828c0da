"""Periodic runs against a search by definition."""

from __future__ import annotations

import random


import pyarrow as pa
from pyspark.sql import functions as F

from fraudmart.llm.runs import Run, collapsed, runs_of, with_runs
from fraudmart.llm.words import blocks
from tests.llm.texts import ODD, documents, prose


def plain_runs(words: list, length: int = 6, repeats: int = 4) -> list[Run]:
    """Every stretch that keeps a period, extended as far as it goes; the smallest period counts."""
    best: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(length, repeats * period):
                best.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(Run(s, n, p) for (s, n), p in best.items())


def plain_collapsed(words: list, runs: list[Run]) -> str:
    gone = {i for r in runs for i in range(r.start + r.period, r.start + r.length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_the_definition():
    draw = random.Random(5)
    texts = []
    for _ in range(600):
        words = draw.choices("ab" if draw.random() < .5 else "abcd", k=draw.randint(0, 40))
        if words and draw.random() < .6:  # a made-up stretch that repeats
            words += draw.choices("abc", k=draw.randint(1, 5)) * draw.randint(3, 9)
        texts.append(" ".join(words))
    found = [r for block in blocks(pa.array(texts), 300) for r in runs_of(block, 6, 4)]
    assert found == [plain_runs(t.split()) for t in texts]
    assert sum(map(len, found)) > 300
    short = [r for block in blocks(pa.array(texts)) for r in runs_of(block, 5, 2)]
    assert short == [plain_runs(t.split(), 5, 2) for t in texts]


def test_long_runs_take_little_time():
    words = ["x"] * 60_000 + prose(1, 100).split() + ["a", "b", "c"] * 20_000
    block, = blocks(pa.array([" ".join(words)]))
    runs = runs_of(block, 6, 4)[0]
    assert runs == [Run(0, 60_000, 1), Run(60_100, 60_000, 3)]
    assert len(collapsed(" ".join(words).encode(), runs).split()) == 1 + 100 + 3


def test_odd_rows(spark):
    docs = documents(spark, ODD + ODD, runs=F.lit(0)).withColumnRenamed("lang", "collapsed")
    rows = with_runs(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD + ODD):
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words) if len(words) < 5000 else [Run(0, 9000, 3)]
        assert [Run(*r) for r in row.runs] == want
        assert row.collapsed == plain_collapsed(words, want)
    assert with_runs(docs.limit(0)).count() == 0
