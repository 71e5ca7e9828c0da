"""What analysts and operators ask after the nightly runs.

Evidence and money behind the reported hits, and a check of what each load received,
staged, set aside and stored. All of it is read from the warehouse that the nightly
job wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import drop_date
from fraudmart.operators import evidence
from fraudmart.plans import nightly
from fraudmart.plans import warehouse as wh
from fraudmart.plans.inputs import read_inputs
from fraudmart.session import new_work_dir

# Staging table: the input it takes, where rejected rows go, and the table it feeds.
LOADS = {
    "stg_transactions": ("txn_drops", "quarantine_transactions", "fact_transactions"),
    "stg_blacklist": ("blacklist_drops", "quarantine_blacklist", "fact_passport_blacklist"),
    "stg_terminals": ("terminal_drops", "quarantine_terminals", "dim_terminals"),
    "stg_clients": ("src_clients", "quarantine_clients", "dim_clients"),
    "stg_accounts": ("src_accounts", "quarantine_accounts", "dim_accounts"),
    "stg_cards": ("src_cards", "quarantine_cards", "dim_cards"),
}


def _loaded(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = nightly.loaded_tables(lambda table: wh.read(spark, root, table))
    return {"transactions": tables.fact, "terminals": tables.terminals, "who": tables.who,
            "blacklist": tables.blacklist, "heavy": tables.busy}


def report_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions behind every row of the accumulated report."""
    return evidence.report_evidence(**_loaded(spark, nightly.month_of_nights(spark, folder)))


def fraud_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Nights, payments and money behind the accumulated report, by person and fraud type."""
    payments = evidence.involved_payments(
        **_loaded(spark, nightly.month_of_nights(spark, folder)))
    # Written out, since nights and payments are counted apart.
    path = new_work_dir(spark, "involved-payments")
    payments.write.parquet(path)
    return evidence.exposure(spark.read.schema(payments.schema).parquet(path))


def reconcile(spark: SparkSession, inputs: dict[str, DataFrame], root: str,
              dates: list[dt.date]) -> DataFrame:
    """Rows received, staged, set aside and loaded, for each date and staging table.

    Source extracts are loaded whole, so each date shows the whole table's counts.
    """
    every_date = F.explode(F.array(*[F.lit(d) for d in dates])).alias("business_date")
    measures = ("received", "staged", "set_aside", "loaded")
    counts = spark.createDataFrame([(d, t, measures[0], 0) for d in dates for t in LOADS],
                                   "business_date date, table_name string, measure string, rows long")
    for staged, (source, rejected, fed) in LOADS.items():
        if staged in wh.DATED:
            # Lines are counted by file first, so that a date is read from each name once.
            files = inputs[source].groupBy("drop_file").agg(F.count(F.lit(1)).alias("lines"))
            found = [files.groupBy(drop_date("drop_file").alias("business_date"))
                     .agg(F.sum("lines").alias("rows")),
                     *[wh.rows_by_date(spark, root, t) for t in (staged, rejected, fed)]]
        else:
            found = [rows.agg(F.count(F.lit(1)).alias("rows")).select(every_date, "rows")
                     for rows in (inputs[source],
                                  *[wh.read(spark, root, t) for t in (staged, rejected, fed)])]
        for measure, rows in zip(measures, found):
            counts = counts.union(rows.select("business_date", F.lit(staged), F.lit(measure), "rows"))
    return counts.where(F.col("business_date").isin(dates)).groupBy("business_date", "table_name").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("rows")).otherwise(0)).alias(m)
          for m in measures])


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The load check of every business date, after a nightly run of each."""
    root = nightly.month_of_nights(spark, folder)
    return reconcile(spark, read_inputs(spark, folder), root,
                     sorted(wh.published_dates(spark, root)))


def backfill(spark: SparkSession, corrected: dict[str, DataFrame], extracts: dict[str, DataFrame],
             root: str, dates: list[dt.date], tables: tuple[str, ...]) -> DataFrame:
    """Run ``dates`` again from corrected drops; rows of ``tables`` by date, before and after.

    The caller vouches that the drops arrived, so one without rows empties its date.
    """
    def stored() -> dict[tuple[dt.date, str], int]:
        return {(r[0], t): r[1] for t in tables
                for r in wh.rows_by_date(spark, root, t).collect()}

    before = stored()
    nightly.run_nightly(spark, corrected, extracts, root, dates, drops_checked=True)
    after = stored()
    return spark.createDataFrame(
        [(d, t, before.get((d, t), 0), after.get((d, t), 0))
         for d in sorted(wh.published_dates(spark, root)) for t in tables],
        "business_date date, table_name string, rows_before long, rows_after long")
