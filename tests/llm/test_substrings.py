"""Repeated byte strings against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudmart.llm.queries import without_repeated_strings
from fraudmart.llm.substrings import drop_repeated_strings, suffix_order
from tests.llm.texts import ODD, documents, prose


def plain(docs: list[tuple], length: int) -> dict[tuple, tuple[int, list[tuple], bytes]]:
    """Bytes, removed stretches and remaining bytes of each (key, text)."""
    seen, result = set(), {}
    for key, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0,
                                                      zlib.crc32((d[1] or "").encode()))):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        edges = np.flatnonzero(np.diff(np.frombuffer(bytes(gone), np.uint8).astype(int), prepend=0, append=0))
        result[key, text] = (len(data), list(map(tuple, edges.reshape(-1, 2).tolist())),
                             bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_suffix_order():
    draw = random.Random(4)
    text = b"".join(draw.choice([b"abc", b"a" * 30, b"ab" * 15, b"xyz" * 12, b"\0\xff"]) for _ in range(150))
    data = np.frombuffer(text, np.uint8)
    for length in (8, 20, 33, 100):
        starts = np.arange(len(data) - length + 1)
        order, same = suffix_order(data, starts, length)
        strings = [text[i:i + length] for i in range(len(starts))]
        assert order.tolist() == sorted(range(len(starts)), key=lambda i: (strings[i], i))
        assert same.tolist() == [n > 0 and strings[order[n]] == strings[order[n - 1]]
                                 for n in range(len(order))]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies and texts that share a line or a passage with others."""
    draw, line = random.Random(6), "This made-up line stands in very many documents, it does."
    texts = [prose(i, draw.randint(1, 60)) for i in range(40)]
    texts += [f"{prose(100 + i, 30)}\n{line}\n{prose(200 + i, 30)}" for i in range(30)]
    texts += [f"{prose(300 + i, 20)}\n{prose(1, 40)}\n{prose(i % 3, 20)}" for i in range(20)]
    for i in range(30):
        words = prose(7, 80).split(" ")
        words[draw.randrange(len(words))] = "é"
        texts.append(" ".join(words))
    return texts + [texts[5]] * 5 + ODD[:7] + ["y" * 300, "ab" * 200 + "y" * 150]


@pytest.mark.parametrize("length, group", [(100, 50_000), (100, 7), (30, 50_000)])
def test_matches_a_dictionary_of_all_strings(spark, texts, length, group):
    docs = documents(spark, texts).repartition(5)
    want = plain(list(enumerate(texts)), length)
    rows = drop_repeated_strings(docs, length, group=group).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, [tuple(s) for s in r.removed], r.kept) == want[r.doc_id, texts[r.doc_id]]


def test_odd_rows(spark):
    texts = [prose(1, 60), prose(2, 60), prose(1, 60) + "!", None, "z" * 5000, prose(2, 60)]
    keys = [3, 3, None, None, 1, 3]
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("key", "print", "anchor", "kept", "removed")})
    rows = drop_repeated_strings(docs).collect()
    want = plain(list(zip(keys, texts)), 100)
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == sorted(
        (k or 0, want[k, t][2]) for k, t in zip(keys, texts))
    assert drop_repeated_strings(docs.limit(0)).count() == 0


def test_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = plain(docs, 100)
    rows = {r.doc_id: tuple(r)[1:] for r in without_repeated_strings(spark, folder).collect()}
    assert rows == {key: (n, sum(b - a for a, b in gone), len(gone), hashlib.sha256(kept).hexdigest())
                    for (key, _), (n, gone, kept) in want.items()}
