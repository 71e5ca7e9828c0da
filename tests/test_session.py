"""How the library's writes use the session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from fraudmart.plans import warehouse as wh
from fraudmart.session import open_partitions

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_a_month_is_written_without_sorting_it(spark, scratch_dir, monkeypatch):
    parquet, seen = DataFrameWriter.parquet, []

    def watched(writer, path, *args, **options):
        seen.append(int(spark.conf.get(SETTING)))
        return parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(SETTING)
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=n) for n in range(31)]
    rows = spark.createDataFrame([(n, d) for n in range(3) for d in days], "id int, business_date date")
    written = wh.Run(spark, scratch_dir).write(rows, "made_up")
    assert seen[0] >= 2 * len(days)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get(SETTING) == before


def test_the_setting_returns_after_an_error(spark):
    before = spark.conf.get(SETTING)
    try:
        with open_partitions(spark):
            raise ValueError
    except ValueError:
        assert spark.conf.get(SETTING) == before
