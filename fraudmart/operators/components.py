"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.session import new_work_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which cuts the lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _nearest(edges: DataFrame, name: str) -> DataFrame:
    """The smallest neighbour of each node ``a``, written out so that a join with a
    busy node can be split."""
    return settled(edges.groupBy("a").agg(F.min("b").alias("least")), name)


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable, for every node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of one type; repeats, loops and either direction are fine.
    Each round first links the larger neighbours of every node to its smallest one, then the
    smaller neighbours. The number of rounds grows with the logarithm of the longest path, and no
    task or driver holds a whole component.
    """
    state, before = edges.where("a <> b").select("a", "b").distinct(), None
    while True:
        both = state.union(state.select("b", "a"))
        least = _nearest(both, "star-large").withColumn("least", F.least("a", "least"))
        state = settled(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                    F.col("least").alias("b"))
                        .where("a <> b").distinct(), "edges-large")
        least = _nearest(state, "star-small")
        state = settled(state.join(least, "a").select(F.col("b").alias("a"),
                                                      F.col("least").alias("b"))
                        .union(least.select("a", "least")).where("a <> b").distinct(),
                        "edges-small")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        before = now
