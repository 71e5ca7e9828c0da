"""Balanced shards of a corpus, cut from prefix sums of text bytes.

Documents are ordered by a hash of their text, in a fixed number of cells. The
cells' byte totals are summed up in that order and cut at equal targets, so each
shard is a contiguous range. Equal texts lie in one range.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RANGES = 4096  # ranges of text hashes
PARTS = 16     # parts of each range, so that no task gets all copies of one text


def cut(sizes: np.ndarray, shards: int, heavy: float = 0.02) -> np.ndarray:
    """The shard of each range, given the ranges' sizes in their order.

    A range above the ``heavy`` share of a shard, such as one with many copies of a text, opens
    the shard with the most room. All others follow in order: their prefix sums are cut where the
    room that is left in each shard ends.
    """
    target = sizes.sum() / shards
    room, chosen = np.full(shards, float(target)), np.zeros(len(sizes), int)
    large = np.flatnonzero(sizes > heavy * target)
    for i in large[np.argsort(-sizes[large], kind="stable")]:
        chosen[i] = room.argmax()
        room[chosen[i]] -= sizes[i]
    light = np.setdiff1d(np.arange(len(sizes)), large)
    room = np.maximum(room, 0)
    middles = np.cumsum(sizes[light]) - sizes[light] / 2
    ends = np.cumsum(room) * (sizes[light].sum() / max(room.sum(), 1))
    chosen[light] = np.minimum(np.searchsorted(ends, middles, side="right"), shards - 1)
    return chosen


def shard_by_bytes(docs: DataFrame, shards: int = 8, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` plus ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, for a separator; a null text has no bytes.
    ``slot`` numbers the rows of a shard from 0 without gaps. All copies of a text are in one
    shard, unless they alone exceed a whole shard; then they are spread over several. An empty
    table gives an empty result, and equal rows get slots of their own. Input columns named like an
    added one are replaced.

    Only totals of ``RANGES * PARTS`` cells reach the driver, whatever the size of the corpus.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    cells = docs.drop("shard", "slot").withColumns({
        "size": F.octet_length(content).cast("long") + 1, "text_crc32": F.crc32(content.cast("binary")),
    }).withColumns({
        "_range": F.shiftright("text_crc32", 32 - RANGES.bit_length() + 1).cast("int"),
        "_part": F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")})
    totals = cells.groupBy("_range", "_part").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    totals = totals.sort_values(["_range", "_part"], ignore_index=True)

    # Copies that exceed a shard are placed part by part, all others range by range.
    whole = totals.groupby("_range")["size"].transform("sum")
    split = whole > totals["size"].sum() / shards
    unit = totals["_range"] * PARTS + totals["_part"].where(split, 0)
    sizes = totals["size"].groupby(unit).sum()
    totals["shard"] = unit.map(dict(zip(sizes.index, cut(sizes.to_numpy(), shards)))).astype(int)
    totals["before"] = totals.groupby("shard")["rows"].cumsum() - totals["rows"]

    spark = docs.sparkSession
    places = spark.createDataFrame(
        totals[["_range", "_part", "shard", "before"]].astype(int).values.tolist(),
        "_range int, _part int, shard int, _before long")
    return (cells.withColumn("_row", F.expr(
        f"row_number() over (partition by _range, _part order by text_crc32, `{key}`)"))
        .join(F.broadcast(places), ["_range", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .drop("_range", "_part", "_row", "_before"))
