"""The fraud report: the four rules' hits in the report's shape, and views of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.functions.columns import ntz
from fraudmart.schemas import REPORT_COLUMNS

EVENT_TYPES = {"invalid_passport": "1", "expired_account": "2", "city_hop": "3",
               "amount_probing": "4"}
REPORT_KEY = ("event_dt", "passport", "fio", "phone", "event_type")


def report_rows(hits: DataFrame, event_type: str, run_ts: dt.datetime | Column,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One rule's hits as report rows: both times become dates.

    ``run_ts`` is a time, or a column of the hits (one run time per row);
    the ``keep`` columns are passed through.
    """
    run = run_ts if isinstance(run_ts, Column) else ntz(run_ts)
    return hits.select(*keep, F.to_date("event_ts").alias("event_dt"), "passport", "fio",
                       "phone", F.lit(event_type).alias("event_type"),
                       F.to_date(run).alias("report_dt"))


def fraud_report(hits_by_rule: dict[str, DataFrame], run_ts: dt.datetime | Column,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The multiset union of the rules' report rows, never de-duplicated.

    Hits that become equal once their time is cut to a date all stay.
    """
    parts = [report_rows(hits_by_rule[rule], code, run_ts, keep)
             for rule, code in EVENT_TYPES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*keep, *REPORT_COLUMNS)


def hit_counts(report: DataFrame) -> DataFrame:
    """Hits per event date and fraud type, and distinct non-NULL passports."""
    return (report.groupBy("event_dt", "event_type")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("passport").alias("persons")))


def multiset_minus(left: DataFrame, right: DataFrame, columns: tuple[str, ...],
                   count_name: str) -> DataFrame:
    """Rows of ``left`` not matched by an equal row of ``right``.

    Each right row cancels at most one equal left row; NULLs compare equal.
    The result has one row per remaining value with its remaining count.
    """
    lc = left.groupBy(*columns).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*columns).agg(F.count(F.lit(1)).alias("_r"))
    rc = rc.select(*[F.col(c).alias(f"_r_{c}") for c in columns], "_r")
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    remaining = F.col("_l") - F.coalesce(F.col("_r"), F.lit(0))
    return (lc.join(rc, cond, "left")
            .withColumn(count_name, remaining.cast("long"))
            .where(F.col(count_name) > 0)
            .select(*columns, count_name))


def cross_day_hits(batch_report: DataFrame, nightly_history: DataFrame) -> DataFrame:
    """Hits a whole-month batch finds that the nightly runs miss."""
    return multiset_minus(batch_report, nightly_history, REPORT_KEY, "missed")
