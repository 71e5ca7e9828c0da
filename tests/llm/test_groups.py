"""SimHash groups against all pairs, components against union-find, and shards."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fraudmart.operators.components import connected
from fraudmart.llm.shards import cut, shard_by_bytes
from fraudmart.llm.simhash import fingerprint, near_duplicates
from tests.llm.texts import ODD, documents, prose


def roots(pairs) -> dict:
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_match_union_find(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(400), draw.randrange(400)) for _ in range(180)]
    pairs += [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7), (3, 9), (9, 3)]
    want = {x: r for x, r in roots(p for p in pairs if p[0] != p[1]).items()}
    rows = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(rows) == len(want) and {r.node: r.root for r in rows} == want


def test_groups_match_all_pairs(spark):
    base = [prose(i, 400) for i in range(6)]
    edited = [b.replace("ba", "BA", 3) + f" extra{k}" for b in base for k in range(4)]
    texts = base + edited + [base[0]] * 5 + ODD
    prints = [plain_fingerprint(t) for t in texts]
    assert prints == [fingerprint((t or "").encode(), 4) for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i + 1)
             if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.component_id for i, r in found.items()} == roots(close)
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(i, 30 + i % 50) for i in range(2000)] + [prose(1, 70)] * 80 + ODD[:7]
    rows = shard_by_bytes(documents(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    sizes, slots, places = [0] * 4, {}, {}
    for r in rows:
        content = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(content) + 1, zlib.crc32(content))
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_copies_beyond_a_shard_are_spread(spark):
    rows = shard_by_bytes(documents(spark, ["the same text"] * 3000 + ["another"] * 10), 8)
    sizes = [r[1] for r in rows.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    assert shard_by_bytes(documents(spark, ["x"]).limit(0)).count() == 0


def test_large_ranges_open_shards():
    chosen = cut(np.array([1] * 50 + [40] + [1] * 50), 2)
    assert chosen[50] == 0 and abs(int((chosen == 1).sum()) - 70) <= 1
