"""Full extracts of the source system's tables over JDBC, read in parallel.

The natural keys are text, so the extract is split on the ``create_dt``
audit time instead: one half-open time range per partial read, plus one read
for rows whose ``create_dt`` is NULL. The ranges cover the whole line, so no
row is lost or read twice; Spark runs the partial reads as parallel tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SOURCE_COLUMNS = {
    "info.clients": ("client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                     "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt"),
    "info.accounts": ("account", "valid_to", "client", "create_dt", "update_dt"),
    "info.cards": ("card_num", "account", "create_dt", "update_dt"),
}


def _literal(ts: dt.datetime) -> str:
    return f"TIMESTAMP '{ts:%Y-%m-%d %H:%M:%S.%f}'"


def time_range_predicates(column: str, lower: dt.datetime, upper: dt.datetime,
                          parts: int) -> list[str]:
    """``parts`` WHERE clauses that split ``column`` into disjoint ranges.

    The first range is open below and the last open above, so values outside
    ``[lower, upper)`` are still read exactly once; a final clause takes the
    NULLs.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    step = (upper - lower) / parts
    bounds = [lower + step * i for i in range(1, parts)]
    clauses = []
    for i in range(parts):
        low = f"{column} >= {_literal(bounds[i - 1])}" if i > 0 else None
        high = f"{column} < {_literal(bounds[i])}" if i < parts - 1 else None
        terms = [t for t in (low, high) if t] or [f"{column} IS NOT NULL"]
        clauses.append(" AND ".join(terms))
    clauses.append(f"{column} IS NULL")
    return clauses


def read_source_table(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      columns: tuple[str, ...] | None = None, split_column: str = "create_dt",
                      lower: dt.datetime | None = None, upper: dt.datetime | None = None,
                      parts: int = 8) -> DataFrame:
    """Every row of ``table``, its columns in source order, read in ``parts``
    time ranges of ``split_column`` plus its NULLs.

    Without ``lower``/``upper`` the bounds are asked of the source (one small
    min/max query); they only balance the reads, never filter rows.
    """
    columns = columns or SOURCE_COLUMNS[table]
    properties = dict(properties or {})
    reader = spark.read.option("preferTimestampNTZ", True)
    if lower is None or upper is None:
        bounds = reader.jdbc(
            url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
            properties=properties).first()
        lower = lower or bounds["lo"] or dt.datetime(1970, 1, 1)
        upper = upper or bounds["hi"] or lower + dt.timedelta(days=1)
        if upper <= lower:
            upper = lower + dt.timedelta(seconds=1)
    predicates = time_range_predicates(split_column, lower, upper, parts)
    return (reader.jdbc(url, table, predicates=predicates, properties=properties)
            .select(*columns))
