"""The six raw inputs, and the month of drops read as one batch."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import date_lit, drop_date
from fraudmart.operators import dimensions, owners, staging
from fraudmart.operators.sequence import HeavyKeys, heavy_keys

INPUT_TABLES = ("txn_drops", "terminal_drops", "blacklist_drops",
                "src_clients", "src_accounts", "src_cards")
DROP_KINDS = {"txn_drops": "transactions", "terminal_drops": "terminals",
              "blacklist_drops": "passport_blacklist"}
# Each raw input, with its staging table and the table of the rows set aside.
STAGED = {
    "txn_drops": ("stg_transactions", "quarantine_transactions"),
    "blacklist_drops": ("stg_blacklist", "quarantine_blacklist"),
    "terminal_drops": ("stg_terminals", "quarantine_terminals"),
    "src_cards": ("stg_cards", "quarantine_cards"),
    "src_accounts": ("stg_accounts", "quarantine_accounts"),
    "src_clients": ("stg_clients", "quarantine_clients"),
}


def read_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw inputs stored as ``<folder>/<name>.parquet``."""
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in INPUT_TABLES}


def drops_of(drops: DataFrame, kind: str, business_date: dt.date) -> DataFrame:
    """The rows of one kind's drop for one business date.

    The prefix test on ``drop_file`` reaches the Parquet scan, so row groups of
    other days are skipped; the exact date test follows.
    """
    name = f"{kind}_{business_date:%d%m%Y}"
    return drops.where(F.col("drop_file").startswith(name)
                       & (drop_date("drop_file") == date_lit(business_date)))


def latest_business_date(drops: DataFrame) -> dt.date:
    """The latest business date among a table's drops (one small aggregate)."""
    latest = drops.select(F.max(drop_date("drop_file"))).first()[0]
    if latest is None:
        raise ValueError("no drops found")
    return latest


def earliest_business_date(drops: DataFrame) -> dt.date:
    earliest = drops.select(F.min(drop_date("drop_file"))).first()[0]
    if earliest is None:
        raise ValueError("no drops found")
    return earliest


def dated_files(drops: DataFrame) -> dict[str, dt.date]:
    """The files among a table's drops, a few for each date, with their business dates.

    Every name is parsed once and not for each line. Files without a date are left out.
    """
    names = drops.select("drop_file").distinct()
    return {name: day for name, day in names.select("drop_file", drop_date("drop_file")).collect()
            if day is not None}


def with_dates(drops: DataFrame, files: dict[str, dt.date]) -> DataFrame:
    """The drop lines with the ``business_date`` that ``files`` gives for their file, if any."""
    days = drops.sparkSession.createDataFrame(list(files.items()), "drop_file string, business_date date")
    return drops.join(F.broadcast(days), "drop_file", "left").select(*drops.columns, "business_date")


def drop_dates(*drops: DataFrame) -> list[dt.date]:
    """The business dates present among some tables' drops (a small list)."""
    return sorted({day for table in drops for day in dated_files(table).values()})


def next_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


class MonthBatch:
    """Every transaction drop of the month as one batch.

    Terminals and the blacklist are those of ``snapshot_date`` (by default
    the latest drop), the dimensions come from the whole source tables, and
    ``run_ts`` (by default the midnight after ``snapshot_date``) stamps the
    report and dates cards that have no creation time.
    """

    def __init__(self, spark: SparkSession, inputs: dict[str, DataFrame],
                 snapshot_date: dt.date | None = None, run_ts: dt.datetime | None = None):
        self.spark, self.inputs = spark, inputs
        if snapshot_date is not None:
            self.snapshot_date = snapshot_date
        if run_ts is not None:
            self.run_ts = run_ts

    @cached_property
    def snapshot_date(self) -> dt.date:
        return latest_business_date(self.inputs["terminal_drops"])

    @cached_property
    def run_ts(self) -> dt.datetime:
        return next_midnight(self.snapshot_date)

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.stage_transactions(self.inputs["txn_drops"])

    @cached_property
    def heavy_cards(self) -> HeavyKeys:
        """Cards too busy for one window task, profiled once from the raw
        lines (card, time and id only) and shared by every sequence rule."""
        return heavy_keys(self.inputs["txn_drops"], "card_num", "trans_date", "transaction_id")

    @cached_property
    def clients(self) -> DataFrame:
        return dimensions.build_dimension(
            self.spark, staging.stage_clients(self.inputs["src_clients"]), "dim_clients")

    @cached_property
    def accounts(self) -> DataFrame:
        return dimensions.build_dimension(
            self.spark, staging.stage_accounts(self.inputs["src_accounts"]), "dim_accounts")

    @cached_property
    def cards(self) -> DataFrame:
        return dimensions.build_dimension(
            self.spark, staging.stage_cards(self.inputs["src_cards"]), "dim_cards", self.run_ts)

    @cached_property
    def owner_rows(self) -> DataFrame:
        return owners.owners(self.cards, self.accounts, self.clients)

    def terminal_drop(self, business_date: dt.date) -> DataFrame:
        return drops_of(self.inputs["terminal_drops"], "terminals", business_date)

    def terminals_on(self, business_date: dt.date) -> DataFrame:
        """The terminal dimension as the nightly full refresh builds it."""
        drop = self.terminal_drop(business_date)
        built = dimensions.build_dimension(
            self.spark, staging.stage_terminals(drop), "dim_terminals")
        return dimensions.delete_missing(built, drop.select("terminal_id"), "dim_terminals")

    @cached_property
    def terminals(self) -> DataFrame:
        return self.terminals_on(self.snapshot_date)

    def blacklist_on(self, business_date: dt.date) -> DataFrame:
        return staging.stage_blacklist(
            drops_of(self.inputs["blacklist_drops"], "passport_blacklist", business_date))

    @cached_property
    def blacklist(self) -> DataFrame:
        return self.blacklist_on(self.snapshot_date)
