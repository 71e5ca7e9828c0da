"""The terminal dimension kept across days instead of rebuilt every night.

Each business date, in order, inserts that day's staged terminals whose id is
not yet in the dimension and then deletes every terminal absent from the
day's drop. Every day's state is written as a new version under the state
folder, and a completed-days log numbers it; a restarted run reads the last
completed version and carries on from the next date. A date that arrives late
is merged in its place, and the dates after it are merged again. Reading each
version back from storage also keeps the plan of every step one day deep.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators import dimensions, staging
from fraudmart.plans.inputs import drops_of, read_inputs
from fraudmart.plans.nightly import drop_dates
from fraudmart.schemas import WAREHOUSE
from fraudmart.session import new_work_dir

COMPLETED = "completed"


def _version_path(state_root: str, day: dt.date) -> str:
    return f"{state_root}/versions/business_date={day:%Y-%m-%d}"


def _read_version(spark: SparkSession, state_root: str, day: dt.date) -> DataFrame:
    """A day's written state; the schema is known, so no file footer is read
    to infer it."""
    schema = WAREHOUSE["dim_terminals"].schema
    return spark.read.schema(schema).parquet(_version_path(state_root, day))


def completed_days(spark: SparkSession, state_root: str) -> dict[dt.date, int]:
    """The dates merged so far, each with the number of its latest merge."""
    try:
        log = spark.read.parquet(f"{state_root}/{COMPLETED}")
    except Exception as error:  # nothing completed yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return {}
        raise
    return dict(sorted(tuple(r) for r in log.groupBy("business_date").agg(F.max("step")).collect()))


def up_to_date(dates: list[dt.date], merged: dict[dt.date, int]) -> list[dt.date]:
    """The first of ``dates``, in order, that were each merged after the one before."""
    finished, last = [], -1
    for day in dates:
        if merged.get(day, -1) <= last:
            break
        finished.append(day)
        last = merged[day]
    return finished


def merge_terminal_days(spark: SparkSession, terminal_drops: DataFrame, state_root: str,
                        dates: list[dt.date], stop_after: int | None = None) -> DataFrame:
    """Apply the daily insert-then-delete merge for ``dates`` and return the
    state after the last one. ``stop_after`` ends the run after that many new
    days (a planned stop; the next call resumes)."""
    dates = sorted(set(dates))
    merged = completed_days(spark, state_root)
    finished = up_to_date(dates, merged)
    state = (_read_version(spark, state_root, finished[-1]) if finished
             else dimensions.empty_table(spark, "dim_terminals"))
    todo = dates[len(finished):]
    for step, day in enumerate(todo[:stop_after], start=max(merged.values(), default=-1) + 1):
        drop = drops_of(terminal_drops, "terminals", day)
        staged_day = staging.stage_terminals(drop).drop("business_date")
        after = dimensions.merge_terminal_day(state, staged_day, drop.select("terminal_id"))
        after.write.mode("overwrite").parquet(_version_path(state_root, day))
        (spark.createDataFrame([(day, step)], "business_date date, step int")
         .write.mode("append").parquet(f"{state_root}/{COMPLETED}"))
        state = _read_version(spark, state_root, day)
    return state


def dim_terminals_daily_merge(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """The terminal dimension after every business date has been merged in.

    With a ``root`` of an earlier call, only the dates still open are merged.
    """
    drops = read_inputs(spark, folder)["terminal_drops"]
    root = root or new_work_dir(spark, "dim_terminals_daily_merge")
    return merge_terminal_days(spark, drops, root, drop_dates(drops))
