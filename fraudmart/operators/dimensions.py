"""Dimension maintenance: insert new keys, delete missing keys, load marks.

Plain Parquet tables take no UPDATE or DELETE, so each operator returns the
table's next state as a DataFrame; the caller writes it to a new location
(never over the table being read).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import ntz
from fraudmart.schemas import WAREHOUSE

DIMENSION_KEYS = {
    "dim_terminals": "terminal_id",
    "dim_cards": "card_num",
    "dim_accounts": "account_num",
    "dim_clients": "client_id",
}

MARK_SEED = dt.datetime(1900, 1, 1)
MARK_SCHEMA = "dwh"


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE[table].schema)


def with_audit_columns(staged: DataFrame, table: str,
                       default_create: dt.datetime | Column | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows in the dimension's shape, plus the ``keep`` columns.

    ``create_dt`` takes the staged ``update_dt`` (NULL when staging has none),
    or ``default_create`` where that is NULL; ``update_dt`` is always NULL.
    """
    created = F.col("update_dt") if "update_dt" in staged.columns else F.lit(None)
    created = created.cast("timestamp_ntz")
    if default_create is not None:
        default = default_create if isinstance(default_create, Column) else ntz(default_create)
        created = F.coalesce(created, default)
    columns = []
    for field in WAREHOUSE[table].schema.fields:
        if field.name == "create_dt":
            columns.append(created.alias("create_dt"))
        elif field.name == "update_dt":
            columns.append(F.lit(None).cast("timestamp_ntz").alias("update_dt"))
        else:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return staged.select(*columns, *keep)


def insert_new(dim: DataFrame, staged: DataFrame, table: str,
               default_create: dt.datetime | Column | None = None) -> DataFrame:
    """Add the staged rows whose key the dimension lacks.

    Existing rows are never updated, staging is never de-duplicated, and a
    NULL key matches nothing, so NULL-key rows land on every run. For
    non-NULL keys, applying the merge twice equals applying it once.
    """
    key = DIMENSION_KEYS[table]
    new_rows = staged.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return dim.unionByName(with_audit_columns(new_rows, table, default_create))


def build_dimension(spark: SparkSession, staged: DataFrame, table: str,
                    default_create: dt.datetime | Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """A dimension rebuilt by inserting staging into an empty target.

    Against an empty target every staged row is new, so this is
    :func:`insert_new` without the join (Spark cannot see that a target
    built at runtime is empty, and would shuffle both sides for nothing).
    """
    return with_audit_columns(staged, table, default_create, keep)


def delete_missing(dim: DataFrame, keys: DataFrame, table: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep the rows whose key is NULL or appears in the ``keys`` snapshot.

    With ``by`` columns, such as the business date, each of their values has a snapshot of its own.
    """
    key = DIMENSION_KEYS[table]
    snapshot = keys.select(*by, F.col([c for c in keys.columns if c not in by][0]).alias(key))
    # A NULL among the keys lets one null-safe join keep the rows without a key as well.
    some = keys.select(*by).distinct() if by else keys.sparkSession.range(1)
    known = snapshot.union(some.select(*by, F.lit(None).cast(snapshot.schema[key].dataType))).alias("k")
    return dim.alias("d").join(
        known, [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in (*by, key)], "left_semi")


def seed_marks(spark: SparkSession, meta: DataFrame, tables: list[str],
               schema_name: str = MARK_SCHEMA) -> DataFrame:
    """Add a mark at 1900-01-01 for each table that has none yet."""
    seeds = spark.createDataFrame(
        [(schema_name, t, MARK_SEED) for t in tables], WAREHOUSE["meta_proj"].schema)
    missing = seeds.join(meta, ["schema_name", "table_name"], "left_anti")
    return meta.unionByName(missing)


def advance_mark(meta: DataFrame, staged: DataFrame, table: str,
                 schema_name: str = MARK_SCHEMA) -> DataFrame:
    """Move a table's mark to staging's latest non-NULL ``update_dt``.

    The mark keeps its value when staging has no such time (the mark may move
    back); rows of other tables, and a missing row, stay as they are.
    """
    if "update_dt" in staged.columns:
        latest = staged.agg(F.max("update_dt").cast("timestamp_ntz")).scalar()
    else:
        latest = F.lit(None).cast("timestamp_ntz")
    target = (F.col("schema_name") == schema_name) & (F.col("table_name") == table)
    return meta.withColumn(
        "max_update_dt",
        F.when(target, F.coalesce(latest, F.col("max_update_dt")))
        .otherwise(F.col("max_update_dt")))


def merge_terminal_day(state: DataFrame, staged_day: DataFrame, drop_keys: DataFrame) -> DataFrame:
    """One day of the terminal dimension kept without truncation.

    Insert the day's staged terminals whose id is new, then delete every row
    whose id is absent from the day's drop (all its lines, valid or not).
    """
    inserted = insert_new(state, staged_day, "dim_terminals")
    return delete_missing(inserted, drop_keys, "dim_terminals")
