"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most ``d``
of their eight bytes, so they share at least ``8 - d`` bytes at the same places.
The inverted index therefore lists each fingerprint under every choice of
``8 - d`` positions and their bytes. A pair that meets there has the guaranteed
number of shared positional bytes, and its bit distance is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators.components import connected
from fraudmart.llm.work import settled, with_batch_columns

SEED = 42
_SLICE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text, as an unsigned number; 0 without words.

    A-Z are lower-cased, words are runs without ASCII blanks, and every shingle counts
    as often as it occurs. A text with fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(joined, SEED)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-shingle])]
    ones, count = np.zeros(64, np.int64), len(starts)
    for at in range(0, count, _SLICE):
        hashes = np.array([hashed(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + _SLICE], ends[at + shingle - 1:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """``docs`` plus ``fingerprint``, the SimHash of the whole text as a signed long."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts),
                             np.uint64, len(texts))
        return [pa.array(prints.view(np.int64))]

    return with_batch_columns(
        docs, T.StructType([T.StructField("fingerprint", T.LongType())]), compute)


def _postings(distance: int) -> Column:
    """The index keys of a fingerprint: a choice of positions, and the bytes there."""
    choices = list(combinations(range(8), 8 - distance))
    return F.array(*[F.struct(F.lit(i).cast("short").alias("places"), F.col("fingerprint")
                              .bitwiseAND(F.lit(int(np.int64(np.uint64(sum(255 << 8 * p for p in places))))))
                              .alias("bytes")) for i, places in enumerate(choices)])


def _close(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def link(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``fingerprint`` and ``root`` for all fingerprints that a chain of links joins to others.

    ``prints`` has distinct values in ``fingerprint``; a link is a bit distance of at most
    ``distance``, 0 to 7. Only neighbours in the order of each posting list are linked at first.
    That joins nearly all of a large group in linear time. What remains are pairs from different
    groups, so every list then compares its rows outside its largest group with all of its rows.
    No link is lost, and no group is written out as pairs.
    """
    listed = prints.select("fingerprint", F.explode(_postings(distance)).alias("key"))
    order = "partition by key order by fingerprint"
    met = settled(listed.select(
        "key", "fingerprint", F.expr(f"lag(fingerprint) over ({order})").alias("before"),
        F.expr(f"lead(fingerprint) over ({order})").alias("after"))
        .where("before is not null or after is not null"), "simhash-postings")
    edges = met.where(_close("fingerprint", "before", distance)).select(
        F.col("fingerprint").alias("a"), F.col("before").alias("b"))
    groups = settled(connected(edges), "simhash-groups")

    rows = settled(met.join(groups, met.fingerprint == groups.node, "left").select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")), "simhash-rooted")
    main = settled(rows.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.count("*").alias("roots")).where("roots > 1"), "simhash-main-groups")
    mixed = rows.join(main, "key").select("key", "fingerprint", "root", "main")
    others = settled(mixed.where("root <> main").select(
        "key", F.col("fingerprint").alias("other"), F.col("root").alias("other_root")),
        "simhash-others")
    bridges = settled(others.join(mixed, "key").where(F.col("root") != F.col("other_root"))
                      .where(_close("fingerprint", "other", distance))
                      .select(F.col("root").alias("a"), F.col("other_root").alias("b")).distinct(),
                      "simhash-bridges")
    merged = connected(bridges).select(F.col("node").alias("root"), F.col("root").alias("top"))
    # A bridge may end at a fingerprint that no first link had reached.
    members = groups.select(F.col("node").alias("fingerprint"), "root").union(
        bridges.selectExpr("explode(array(a, b)) as root").distinct()
        .join(groups.select(F.col("node").alias("root")), "root", "left_anti")
        .select("root", F.col("root").alias("top")))
    return members.join(merged, "root", "left").select(
        "fingerprint", F.coalesce("top", "root").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, one row for each document.

    ``component_id`` is the smallest key reachable over links, the document's own included. Texts
    without words, null ones too, share fingerprint 0 and so one group. Equal rows fall in the same
    group; a null key never is the smallest unless all keys of the group are null.
    """
    prints = settled(with_fingerprints(docs.select(key, text), shingle, text)
                     .select(key, "fingerprint"), "simhash-fingerprints")
    least = settled(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "simhash-distinct")
    rooted = settled(link(least.select("fingerprint"), distance), "simhash-roots")
    groups = least.join(rooted, "fingerprint").groupBy("root").agg(F.min("least").alias("top"))
    chosen = settled(least.join(rooted.join(groups, "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("top", "least").alias("component_id")), "simhash-components")
    return prints.join(chosen, "fingerprint").select(key, "fingerprint", "component_id")
