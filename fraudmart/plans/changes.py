"""Queries over a month in which clients, accounts and cards change from night to night."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import history, staging
from fraudmart.operators.components import connected, settled
from fraudmart.plans import nightly
from fraudmart.plans.inputs import DROP_KINDS, drop_dates, read_inputs
from fraudmart.session import new_work_dir

CHANGES = {"src_clients": "person_changes", "src_accounts": "account_changes",
           "src_cards": "card_changes"}
FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 30)


def _versions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: history.versions(spark.read.parquet(f"{folder}/{name}.parquet"),
                                   spark.read.parquet(f"{folder}/{changes}.parquet"))
            for name, changes in CHANGES.items()}


def nightly_runs_with_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The report of every night, each with the owners as they stood on its date.

    The dimensions are stored with the dates between which each row held, so a row that never changes
    is stored once, and ``nightly.dimension_states`` gives them as of each business date.
    """
    inputs = read_inputs(spark, folder)
    drops = {name: inputs[name] for name in DROP_KINDS}
    dates = drop_dates(*drops.values())
    root = root or new_work_dir(spark, "nightly_runs_with_changes")
    nightly.run_nightly(spark, drops, _versions(spark, folder), root, dates)
    return nightly.report_for(spark, root)


def card_owner_history(spark: SparkSession, folder: str, first: dt.date = FIRST_DAY,
                       last: dt.date = LAST_DAY) -> DataFrame:
    """Who owned each card on which dates, to settle whom a past payment belongs to."""
    staged = {name: staging.staged(rows, name) for name, rows in _versions(spark, folder).items()}
    return history.owner_history(staged["src_cards"], staged["src_accounts"], staged["src_clients"],
                                 first, last).select(
        "card_num", "account_num", "valid_to", "client_id", "passport", "passport_valid_to", "fio",
        "phone", "first_date", "last_date")


def linked_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients tied together by shared cards, accounts, passports or phones, with each group's hits.

    Every shared value ties its clients to the smallest of them, so a value that many share gives one
    link for each and never all pairs.
    """
    owned = settled(card_owner_history(spark, folder).select(
        "client_id", "card_num", "account_num", "passport", "phone").distinct(), "card-owners")
    shared = owned.select("client_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))
        for c in ("card_num", "account_num", "passport", "phone")])).alias("tie")).where(
        F.trim("tie.value") != "").distinct()
    least = shared.groupBy("tie").agg(F.min("client_id").alias("b"))
    links = shared.join(least, "tie").select(F.col("client_id").alias("a"), "b").where("a <> b").distinct()
    grouped = owned.select("client_id").distinct().join(
        connected(links).withColumnRenamed("node", "client_id"), "client_id", "left").select(
        "client_id", F.coalesce("root", "client_id").alias("group_id"))
    groups = settled(grouped, "client-groups")

    report = nightly_runs_with_changes(spark, folder).groupBy("passport").agg(F.count("*").alias("rows"))
    passports = owned.where(F.trim("passport") != "").join(groups, "client_id").select(
        "group_id", "passport").distinct()
    hits = passports.join(report, "passport").groupBy("group_id").agg(F.sum("rows").alias("hits"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("clients"))
    return groups.join(sizes, "group_id").join(hits, "group_id", "left").select(
        "client_id", "group_id", "clients", F.coalesce("hits", F.lit(0)).alias("hits"))
