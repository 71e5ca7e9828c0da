"""The warehouse on disk: versions of tables, and the log that says which ones count.

Every run writes its tables to folders of its own, beside those of earlier runs. Nothing it
writes counts until one small file is appended to the log, which makes all its tables and dates
current at once. A run that stops earlier leaves the old rows as they were, and a rerun replaces
exactly its own dates.

A table's versions lie in ``<folder>/run=<run>/stored_as=<table>``, and those of tables fed by
daily drops are partitioned by ``business_date`` below. Rows that load and rows that are set aside
come from one parse and one write, so two tables may share a folder. Readers take the runs and dates
that they need from the log, so a night costs the same however old the warehouse is. Old versions
stay until someone removes the folders of runs that the log no longer points to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.operators.staging import Split
from fraudmart.schemas import WAREHOUSE, Table
from fraudmart.session import open_partitions

# Tables that hold one partition per business date.
DATED = ("stg_transactions", "stg_blacklist", "stg_terminals", "fact_transactions",
         "fact_passport_blacklist", "dim_terminals", "rep_fraud", "quarantine_transactions",
         "quarantine_terminals", "quarantine_blacklist")
LOG = "current"
_LOG_SCHEMA = ("table_name string, business_date date, run string, folder string, columns string, "
               "run_ts timestamp_ntz, stored_as string")


class Version(NamedTuple):
    """Where a table, or one date of it, was written by a run."""
    business_date: dt.date | None
    run: str
    folder: str
    columns: str
    stored_as: str  # the table under whose name the rows lie, which may be another one


def location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(location(root, LOG))
    except Exception as error:  # no run has committed yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def versions(spark: SparkSession, root: str, table: str,
             dates: list[dt.date] | None = None) -> list[Version]:
    """The current version of a table; for a dated one, of each of its ``dates``."""
    log = _log(spark, root).where(F.col("table_name") == table).withColumn(
        "stored_as", F.coalesce("stored_as", "table_name"))
    if dates is not None:
        log = log.where(F.col("business_date").isNull() | F.col("business_date").isin(list(dates)))
    latest = log.groupBy("business_date").agg(F.max(
        F.struct("run", "folder", "columns", "stored_as")).alias("v"))
    return [Version(*r) for r in latest.select("business_date", "v.*").collect()]


def _scan(spark: SparkSession, root: str, found: list[Version]) -> DataFrame:
    """The rows of these versions; only their folders are listed and only their dates read."""
    parts = []
    for place in sorted({(v.folder, v.columns, v.stored_as) for v in found}):
        here = [v for v in found if (v.folder, v.columns, v.stored_as) == place]
        folder, columns, table = place
        schema, base = T.StructType.fromJson(json.loads(columns)), location(root, folder)
        rows = (spark.read.schema(T.StructType([*schema, *_PARTITIONS])).option("basePath", base)
                .parquet(*[f"{base}/run={run}" for run in sorted({v.run for v in here})])
                .where(F.col("stored_as") == table))
        if here[0].business_date is not None:
            rows = rows.where(F.concat_ws(" ", "run", "business_date").isin(
                [f"{v.run} {v.business_date}" for v in here]))
        parts.append(rows.select(*schema.names))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


_PARTITIONS = (T.StructField("run", T.StringType()), T.StructField("stored_as", T.StringType()))


class Run:
    """The tables that one run writes. Nobody else sees them before :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str):
        latest = _log(spark, root).agg(F.max("run")).first()[0]
        number = int(latest.split("-")[0]) + 1 if latest else 1
        self.spark, self.root = spark, root
        self.name = f"{number:08d}-{uuid.uuid4().hex[:8]}"  # later runs have greater names
        self.written: dict[str, Version] = {}

    def _write(self, rows: DataFrame, folder: str, tables: dict[str, T.StructType]) -> None:
        dated = ["business_date"] if "business_date" in rows.columns else []
        with open_partitions(rows.sparkSession):
            (rows.write.partitionBy("stored_as", *dated)
             .parquet(f"{location(self.root, folder)}/run={self.name}"))
        for table, schema in tables.items():
            self.written[table] = Version(None, self.name, folder, schema.json(), table)

    def write(self, rows: DataFrame, table: str) -> DataFrame:
        """Write a table and return it as read back."""
        named = rows.withColumn("stored_as", F.lit(table))
        self._write(named, table, {table: rows.schema})
        return self.read(table)

    def write_split(self, split: Split, table: str, aside: str) -> DataFrame:
        """Write the rows that load as ``table`` and the others as ``aside``, in one pass."""
        rows, schema = split.rows, split.rows.schema
        named = rows.withColumn("stored_as", F.when(F.col("loads"), table).otherwise(aside))
        self._write(named.drop("loads"), table, {
            name: T.StructType([schema[c] for c in columns])
            for name, columns in ((table, split.staged), (aside, split.aside))})
        return self.read(table)

    def load_from(self, staged: str, table: str) -> DataFrame:
        """Load all rows of a staged table into ``table``, without a second copy of them.

        Files never change once they are written, so both tables can point to the same ones.
        """
        self.written[table] = self.written[staged]
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """A table as this run wrote it."""
        return _scan(self.spark, self.root, [self.written[table]])

    def dates(self) -> list[dt.date]:
        """The business dates that any table of this run has rows for."""
        found: set[dt.date] = set()
        for folder in {v.folder for t, v in self.written.items() if "business_date" in v.columns}:
            rows = self.spark.read.schema("business_date date").parquet(
                f"{location(self.root, folder)}/run={self.name}")
            found |= {r[0] for r in rows.select("business_date").distinct().collect() if r[0] is not None}
        return sorted(found)

    def commit(self, dates: list[dt.date] | None = None,
               run_ts: dict[dt.date, dt.datetime] | None = None) -> None:
        """Make everything that this run wrote current, for ``dates`` in the tables that have dates.

        A date without rows in a table is empty from then on. By default the dates are those written.
        """
        dates = self.dates() if dates is None else dates
        lines = [(table, day, v.run, v.folder, v.columns, (run_ts or {}).get(day), v.stored_as)
                 for table, v in self.written.items()
                 for day in (dates if '"business_date"' in v.columns else [None])]
        # One file, so that it appears whole or not at all.
        self.spark.createDataFrame(lines, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            location(self.root, LOG))


def load(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Write ``rows`` as a table, replacing it or the dates they have, and read them back."""
    run = Run(rows.sparkSession, root)
    written = run.write(rows, table)
    run.commit()
    return written


def schema_of(table: str) -> T.StructType:
    """The declared columns of a warehouse table, with its date."""
    fields = [T.StructField(c.name, c.dtype) for c in WAREHOUSE[table].columns]
    if table in DATED:
        fields.append(T.StructField("business_date", T.DateType()))
    return T.StructType(fields)


def read(spark: SparkSession, root: str, table: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The current rows of a table, of some dates only if it has dates and they are given.

    A warehouse table that no run has written yet is empty.
    """
    found = versions(spark, root, table, dates)
    if found:
        return _scan(spark, root, found)
    if table in WAREHOUSE:
        return spark.createDataFrame([], schema_of(table))
    raise ValueError(f"no run has written {table}" + (f" for {dates}" if dates else ""))


def rows_by_date(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``business_date`` and ``rows`` of a dated table; only file footers are read."""
    return read(spark, root, table).groupBy("business_date").agg(F.count(F.lit(1)).alias("rows"))


def published_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """Business dates whose report was published."""
    return {v.business_date for v in versions(spark, root, "rep_fraud")}


# The same tables in a session's catalog -------------------------------------------

def ddl(table: Table, database: str, root: str) -> str:
    """``CREATE TABLE`` text for a warehouse table, with its length limits."""
    columns = []
    for c in table.columns:
        dtype = f"VARCHAR({c.max_length})" if c.max_length else c.dtype.simpleString().upper()
        columns.append(f"`{c.name}` {dtype}")
    partition = ""
    if table.name in DATED:
        columns.append("`business_date` DATE")
        partition = " PARTITIONED BY (business_date)"
    return (f"CREATE TABLE IF NOT EXISTS `{database}`.`{table.name}` ({', '.join(columns)}) "
            f"USING parquet{partition} LOCATION '{location(root, 'declared')}/{table.name}'")


def create_tables(spark: SparkSession, database: str, root: str) -> list[str]:
    """Declare the eighteen warehouse tables in ``database``, stored under ``root``.

    String columns are declared ``VARCHAR(n)``, so Spark refuses an insert of
    an over-long value into the catalog table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in WAREHOUSE.values():
        spark.sql(ddl(table, database, root))
    return list(WAREHOUSE)


def point_tables(spark: SparkSession, database: str, root: str) -> dict[str, int]:
    """Point the catalog's tables and partitions to the current versions; the rows of each table."""
    counts = {}
    for table in WAREHOUSE:
        name, rows = f"`{database}`.`{table}`", read(spark, root, table)
        at = {v.business_date: f"{location(root, v.folder)}/run={v.run}/stored_as={v.stored_as}"
              for v in versions(spark, root, table)}
        if table in DATED:
            by_date = dict(map(tuple, rows_by_date(spark, root, table).collect()))
            counts[table] = sum(by_date.values())
            if by_date:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(
                    f"PARTITION (business_date = '{day}') LOCATION '{at[day]}/business_date={day}'"
                    for day in sorted(by_date)))
                for day in sorted(by_date):
                    spark.sql(f"ALTER TABLE {name} PARTITION (business_date = '{day}') "
                              f"SET LOCATION '{at[day]}/business_date={day}'")
        else:
            counts[table] = rows.count()
            if counts[table]:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{at[None]}'")
    return counts


def declared_columns(spark: SparkSession, database: str) -> DataFrame:
    """The columns of the declared tables as Spark's catalog reports them."""
    rows = []
    for table in WAREHOUSE:
        for position, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{table}`"),
                                     start=1):
            rows.append((table, position, c.name, c.dataType, c.isPartition))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "declared_type string, is_partition boolean")


def table_catalog(spark: SparkSession) -> DataFrame:
    """The declared columns of every warehouse table, one row per column."""
    rows = []
    for table in WAREHOUSE.values():
        for position, c in enumerate(table.columns, start=1):
            rows.append((table.name, table.layer, position, c.name,
                         c.dtype.simpleString(), c.max_length))
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("layer", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("max_length", T.IntegerType())]))
