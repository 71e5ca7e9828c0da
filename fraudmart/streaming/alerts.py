"""Card alerts while transactions stream in.

City hops and amount probing depend on what a card did just before, and a transaction may arrive
up to ``LATE_DAYS`` after it happened. So each micro-batch looks again at all transactions that a
late one can still reach, together with the new ones, and states the alerts of that period anew.
Alerts older than that are final.

The folder ``root`` holds three tables:

- ``recent``: the transactions that later batches need. It has two versions, written in turn, so a
  batch that is repeated after a failure starts from the same rows as before.
- ``alerts``: the alerts that each batch found in the period open before it.
- ``batches``: one small row per finished batch, with the time before which nothing changes any
  more. A batch counts once its row is written.

Transaction files must arrive in date order; files of one date, or of several, may share a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.columns import midnight, ntz
from fraudmart.operators import rules, staging
from fraudmart.operators.sequence import DEFAULT_SPLIT_ROWS, heavy_keys
from fraudmart.streaming.ingest import transaction_stream

LATE_DAYS = 3
# Both rules look back less than this far.
LOOK_BACK = dt.timedelta(hours=1)
CITY_HOP, AMOUNT_PROBING = "3", "4"
ALERT_COLUMNS = ("event_type", "trans_id", "card_num", "event_ts", "amt", "terminal")
_RECENT = ("trans_id string, trans_date timestamp_ntz, card_num string, business_date date, "
           "oper_result string, amt decimal(18,2), terminal string")
_ALERTS = ("event_type string, trans_id string, card_num string, event_ts timestamp_ntz, "
           "amt decimal(18,2), terminal string, batch_id long")
_BATCHES = "closed_before timestamp_ntz, batch_id long"


def _earliest(business_date: str) -> F.Column:
    """The earliest time that a drop of this date may hold."""
    return midnight(F.date_sub(business_date, LATE_DAYS))


def first_arrivals(transactions: DataFrame) -> DataFrame:
    """Each transaction once, as the drop of its earliest business date gave it.

    Few are repeated, so the rows go to their groups at once: to sort and fold them within each
    task first would cost a second sort and save next to nothing.
    """
    key = ("trans_id", "trans_date", "card_num")
    rest = ("business_date", "oper_result", "amt", "terminal")
    return (transactions.select(*key, *rest).repartition(*key).groupBy(*key).agg(F.min(F.struct(*rest)).alias("first"))
            .select(*key, "first.*"))


def find_alerts(transactions: DataFrame, terminals: DataFrame,
                split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """One row per rule and transaction that fires, whoever owns the card.

    A terminal's city is the one listed for the transaction's ``business_date``. A terminal listed
    twice does not double an alert.
    """
    heavy = heavy_keys(transactions, "card_num", "trans_date", "trans_id", split_rows)
    rows = transactions.withColumn("at", F.col("terminal"))
    hops = rules.firing_hops(rows, terminals, "elapsed", split_rows, heavy=heavy, carry=("amt", "at"),
                             listed_by=("business_date",))
    probes = rules.firing_probes(rows, split_rows=split_rows, heavy=heavy, carry=("at",))
    found = [rows.select(F.lit(kind).alias("event_type"), "trans_id", "card_num",
                         F.col("trans_date").alias("event_ts"), "amt", F.col("at").alias("terminal"))
             for kind, rows in ((CITY_HOP, hops), (AMOUNT_PROBING, probes))]
    return found[0].distinct().unionByName(found[1])


def _batches(spark: SparkSession, root: str) -> DataFrame:
    """For each finished batch, the time before which its alerts are final."""
    return spark.read.schema(_BATCHES).parquet(f"{root}/batches")


def _write(rows: DataFrame, path: str, by: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def add_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
              terminals: DataFrame) -> None:
    """Take in the staged transactions of one batch, and state the alerts of the open period."""
    def recent(number: int) -> DataFrame:
        return spark.read.schema(_RECENT).parquet(f"{root}/recent/{number % 2}")

    new = batch.where(F.col("card_num").isNotNull()
                      & (F.col("trans_date") >= _earliest("business_date")))
    closed = None  # nothing is final before the first batch
    if batch_id > 0:
        closed = _batches(spark, root).where(F.col("batch_id") == batch_id - 1).first()["closed_before"]
        new = new.unionByName(recent(batch_id - 1), allowMissingColumns=True)
        if closed is not None:
            new = new.where(F.col("trans_date") >= ntz(closed - LOOK_BACK))
    first_arrivals(new).write.mode("overwrite").parquet(f"{root}/recent/{batch_id % 2}")

    alerts = find_alerts(recent(batch_id), terminals)
    if closed is not None:
        alerts = alerts.where(F.col("event_ts") >= ntz(closed))
    _write(alerts.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/alerts", "batch_id")

    # The latest date so far is among the recent rows, unless its drops had no rows.
    latest = recent(batch_id).agg(_earliest(F.max("business_date")).alias("closed_before"))
    _write(latest.select(F.greatest("closed_before", F.lit(None) if closed is None else ntz(closed))
                         .alias("closed_before"), F.lit(batch_id).cast("long").alias("batch_id")),
           f"{root}/batches", "batch_id")


def stream_alerts(spark: SparkSession, folder: str, root: str, checkpoint: str,
                  terminals: DataFrame, archive_dir: str | None = None,
                  max_files: int | None = None) -> StreamingQuery:
    """Watch ``folder`` for transaction files and keep the alerts under ``root`` up to date.

    ``terminals`` has the terminal list of each ``business_date``, known before its transactions.
    Runs until the files present are consumed; call it again, with the same ``root`` and
    ``checkpoint``, whenever new files may have arrived.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, staging.stage_transactions(batch), batch_id, root, terminals)

    return (transaction_stream(spark, folder, archive_dir, max_files).writeStream
            .foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last finished batch: the final ones and those of the open period."""
    finished = _batches(spark, root)
    last = finished.agg(F.max("batch_id")).first()[0]
    return (spark.read.schema(_ALERTS).parquet(f"{root}/alerts").join(finished, "batch_id")
            .where((F.col("event_ts") < F.col("closed_before")) | (F.col("batch_id") == last))
            .select(*ALERT_COLUMNS))
