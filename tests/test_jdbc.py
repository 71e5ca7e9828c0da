"""The extract's time ranges cover every value exactly once.

No database is started for the tests; the clauses are checked against
invented timestamps evaluated in Spark SQL.
"""

from __future__ import annotations

import datetime as dt
import re

from fraudmart.sources.jdbc import time_range_predicates


def test_ranges_cover_every_value_once(spark):
    lower, upper = dt.datetime(2019, 1, 1), dt.datetime(2024, 1, 1)
    clauses = time_range_predicates("create_dt", lower, upper, 5)
    assert len(clauses) == 6 and clauses[-1] == "create_dt IS NULL"
    values = [None, dt.datetime(2000, 1, 1), lower, dt.datetime(2021, 6, 30, 12),
              upper, dt.datetime(2030, 1, 1)]
    spark.createDataFrame([(v,) for v in values], "create_dt timestamp").createOrReplaceTempView("t")
    hits = [0] * len(values)
    for clause in clauses:
        where = re.sub(r"TIMESTAMP '([^']*)'", r"TIMESTAMP '\1'", clause)
        rows = spark.sql(f"SELECT create_dt FROM t WHERE {where}").collect()
        for row in rows:
            hits[values.index(row[0])] += 1
    assert hits == [1] * len(values)


def test_one_part_reads_everything(spark):
    assert time_range_predicates("c", dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), 1) == [
        "c IS NOT NULL", "c IS NULL"]
