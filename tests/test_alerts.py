"""Card alerts over made-up transactions that arrive in several batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fraudmart.streaming.alerts import (
    add_batch, current_alerts, find_alerts, first_arrivals)

STAGED = ("trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
          "amt decimal(18,2), oper_result string, terminal string, business_date date")
NIGHT = dt.datetime(2021, 3, 1, 23, 50)


def row(number: int, minutes: int, amt: int = 10, result: str = "SUCCESS", terminal: str = "north",
        day: int = 1, card: str = "made-up card"):
    return (f"{number:03}", NIGHT + dt.timedelta(minutes=minutes), card, "PAYMENT", Decimal(amt),
            result, terminal, dt.date(2021, 3, day))


@pytest.fixture()
def terminals(spark):
    return spark.createDataFrame(
        [(t, t.upper(), dt.date(2021, 3, day)) for t in ("north", "south") for day in range(1, 12)],
        "terminal_id string, terminal_city string, business_date date")


def found(alerts) -> list[tuple[str, str]]:
    return sorted((r["event_type"], r["trans_id"]) for r in alerts.collect())


def test_late_rows_make_and_withdraw_alerts(spark, scratch_dir, terminals):
    batches = [
        # A hop across midnight, and a success followed by two rejections.
        ([row(1, 0), row(2, 30, terminal="south", day=2), row(3, 100, 50, terminal="south", day=2),
          row(4, 102, 40, "REJECT", day=2), row(5, 106, 20, "REJECT", day=2)],
         [("3", "002")]),
        # The missing rejection comes late, and a resent payment counts once.
        ([row(6, 104, 30, "REJECT", day=3), row(2, 30, terminal="north", day=3)],
         [("3", "002"), ("4", "005")]),
        # A payment in between breaks the probing and is a hop of its own, as is the one after it.
        ([row(7, 103, 35, terminal="north", day=4)], [("3", "002"), ("3", "007")]),
        # Much later, the alerts are final and the old rows are released.
        ([row(8, 60 * 24 * 8, day=10)], [("3", "002"), ("3", "007")]),
        ([row(9, 60 * 24 * 9, day=11)], [("3", "002"), ("3", "007")]),
    ]
    for number, (rows, expected) in enumerate(batches):
        batch = spark.createDataFrame(rows, STAGED)
        for _ in range(2):  # a batch repeated after a failure changes nothing
            add_batch(spark, batch, number, scratch_dir, terminals)
            assert found(current_alerts(spark, scratch_dir)) == expected, number
    kept = spark.read.parquet(f"{scratch_dir}/recent/{number % 2}")
    assert sorted(r["trans_id"] for r in kept.collect()) == ["008", "009"]


def test_batches_without_rows(spark, scratch_dir, terminals):
    none = spark.createDataFrame([], STAGED)
    untimed = ("010", None, "made-up card", *row(10, 0)[3:])
    too_late = row(11, -60 * 24 * 5)
    for number, batch in enumerate([none, none, spark.createDataFrame([untimed, too_late], STAGED), none]):
        add_batch(spark, batch, number, scratch_dir, terminals)
    assert current_alerts(spark, scratch_dir).count() == 0


def test_a_busy_card_is_split(spark, terminals):
    rows = spark.createDataFrame(
        [row(n, n, terminal="north" if n % 3 else "south") for n in range(200)], STAGED)
    whole, split = (found(find_alerts(rows, terminals, size)) for size in (1000, 20))
    assert whole == split and len(whole) == 133


def test_transactions_are_dealt_out_before_they_are_sorted(spark):
    plan = first_arrivals(spark.createDataFrame([row(1, 0)], STAGED))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rsplit("Exchange", 1)[-1]
