"""Staging, dimension maintenance and load marks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudmart import schemas
from fraudmart.functions.columns import drop_last_char, round_to_second
from fraudmart.operators import dimensions, staging

CARD = "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz"
STAGED_CARD = "card_num string, account_num string, update_dt timestamp_ntz"
TERMINAL = ("terminal_id string, terminal_type string, terminal_city string, "
            "terminal_address string, create_dt timestamp_ntz, update_dt timestamp_ntz")
T0 = dt.datetime(2021, 1, 1)


def keys(df, key):
    return Counter(r[key] for r in df.collect())


def test_insert_new_adds_only_new_keys(spark):
    dim = spark.createDataFrame([("a", "1", T0, None), ("b", "1", T0, None)], CARD)
    staged = spark.createDataFrame([("b", "2", None), ("c", "1", None), ("c", "2", None),
                                    (None, "1", None)], STAGED_CARD)
    run_ts = dt.datetime(2021, 3, 2)
    out = dimensions.insert_new(dim, staged, "dim_cards", run_ts)
    assert Counter((r["card_num"], r["account_num"]) for r in out.collect()) == Counter(
        [("a", "1"), ("b", "1"), ("c", "1"), ("c", "2"), (None, "1")])
    assert {r["create_dt"] for r in out.where(F.col("card_num") == "c").collect()} == {run_ts}
    # Applying it again adds nothing for non-NULL keys; the NULL key lands again.
    again = dimensions.insert_new(out, staged, "dim_cards", run_ts)
    assert keys(again, "card_num") == keys(out, "card_num") + Counter([None])


def test_delete_missing(spark):
    dim = spark.createDataFrame([("a", "POS", "x", "y", None, None), ("b", "POS", "x", "y", None, None),
                                 (None, "POS", "x", "y", None, None)], TERMINAL)
    snapshot = spark.createDataFrame([("b",), ("c",)], "terminal_id string")
    assert keys(dimensions.delete_missing(dim, snapshot, "dim_terminals"), "terminal_id") == \
        Counter(["b", None])
    own = dim.select("terminal_id")
    assert keys(dimensions.delete_missing(dim, own, "dim_terminals"), "terminal_id") == \
        Counter(["a", "b", None])


@pytest.mark.parametrize("staged, expected", [
    ([dt.datetime(2021, 3, 2)], dt.datetime(2021, 3, 2)),
    ([dt.datetime(2021, 2, 1)], dt.datetime(2021, 2, 1)),
    ([], dt.datetime(2021, 3, 1)),
    ([None], dt.datetime(2021, 3, 1)),
])
def test_advance_mark(spark, staged, expected):
    meta = spark.createDataFrame([("dwh", "dim_cards", dt.datetime(2021, 3, 1)),
                                  ("dwh", "dim_clients", dt.datetime(2020, 1, 1))],
                                 schemas.WAREHOUSE["meta_proj"].schema)
    rows = spark.createDataFrame([("c", "a", t) for t in staged], STAGED_CARD)
    out = {r["table_name"]: r["max_update_dt"]
           for r in dimensions.advance_mark(meta, rows, "dim_cards").collect()}
    assert out == {"dim_cards": expected, "dim_clients": dt.datetime(2020, 1, 1)}


def test_marks_need_a_seed(spark):
    empty = dimensions.empty_table(spark, "meta_proj")
    rows = spark.createDataFrame([("c", "a", T0)], STAGED_CARD)
    assert dimensions.advance_mark(empty, rows, "dim_cards").count() == 0
    seeded = dimensions.seed_marks(spark, empty, ["dim_cards"])
    assert [tuple(r) for r in seeded.collect()] == [("dwh", "dim_cards", dt.datetime(1900, 1, 1))]
    # Seeding twice adds nothing.
    assert dimensions.seed_marks(spark, seeded, ["dim_cards"]).count() == 1


def test_drop_last_char(spark):
    df = spark.createDataFrame([("1234 ",), ("1234",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(drop_last_char("c")).collect()] == ["1234", "123", "", None]


def test_card_creation_time_defaults_to_the_run(spark):
    src = spark.createDataFrame([("1234 ", "acc", dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)),
                                 ("5678 ", "acc", None, None)], schemas.SRC_CARDS)
    run_ts = dt.datetime(2021, 3, 2)
    dim = dimensions.build_dimension(spark, staging.stage_cards(src), "dim_cards", run_ts)
    assert {r["card_num"]: (r["create_dt"], r["update_dt"]) for r in dim.collect()} == {
        "1234": (dt.datetime(2020, 1, 1), None), "5678": (run_ts, None)}


def test_round_to_second(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 1, 23, 59, 59, 600000),),
                                (dt.datetime(2021, 3, 1, 0, 0, 0, 499999),),
                                (dt.datetime(2021, 3, 1, 0, 0, 0, 500000),), (None,)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(round_to_second("t")).collect()] == [
        dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 1, 0, 0, 1), None]


def test_stage_and_quarantine_account_for_every_row(spark):
    # Made-up raw lines, including the kinds of junk the drops carry.
    rows = [("000001", dt.datetime(2021, 3, 1, 10), "1234,56", "4000000000000001", "PAYMENT",
             "SUCCESS", "T1", "transactions_01032021.txt"),
            ("000002", None, "1.235", "4000000000000001", "PAYMENT", "SUCCESS", "T1",
             "transactions_01032021.txt"),
            ("000003", None, "н/д", None, None, None, None, "transactions_01032021.txt"),
            ("000004", None, "1 234,50", None, None, None, None, "transactions_01032021.txt"),
            ("000005", None, "", None, None, None, None, "transactions_01032021.txt"),
            ("000006", None, None, None, None, None, None, "transactions_01032021.txt"),
            ("000007", None, "12,34,56", None, None, None, None, "transactions_02032021.txt"),
            ("000008", None, "-5", "x" * 21, None, None, None, "transactions_02032021.txt"),
            ("000009", None, "+5,5", None, None, None, None, "transactions_02032021.txt"),
            ("000010", None, "5.", None, None, None, None, "transactions_02032021.txt"),
            ("000011", None, "bad", "x" * 21, None, None, None, "transactions_02032021.txt")]
    raw = spark.createDataFrame(rows, schemas.TXN_DROPS)
    staged = {r["trans_id"]: r for r in staging.stage_transactions(raw).collect()}
    assert set(staged) == {"000001", "000002", "000009"}
    assert str(staged["000001"]["amt"]) == "1234.56"
    assert str(staged["000002"]["amt"]) == "1.24"
    assert staged["000009"]["business_date"] == dt.date(2021, 3, 2)
    reasons = {r["transaction_id"]: r["reason"]
               for r in staging.quarantine_transactions(raw).collect()}
    assert reasons == {"000003": "amount", "000004": "amount", "000005": "amount",
                       "000006": "amount", "000007": "amount", "000008": "length",
                       "000010": "amount", "000011": "amount"}


def test_over_long_client_is_set_aside(spark):
    src = spark.createDataFrame(
        [("K1", "x" * 21, "A", "B", None, "1 1", None, "+1", T0, None),
         ("K2", "Short", "A", None, None, "1 2", None, "+2", T0, None)], schemas.SRC_CLIENTS)
    assert [r["client_id"] for r in staging.stage_clients(src).collect()] == ["K2"]
    assert [r["client_id"] for r in staging.client_rejects(src).collect()] == ["K1"]
    violations = staging.length_violations({
        "txn_drops": spark.createDataFrame([], schemas.TXN_DROPS),
        "terminal_drops": spark.createDataFrame([], schemas.TERMINAL_DROPS),
        "blacklist_drops": spark.createDataFrame([], schemas.BLACKLIST_DROPS),
        "src_clients": src,
        "src_accounts": spark.createDataFrame([], schemas.SRC_ACCOUNTS),
        "src_cards": spark.createDataFrame([], schemas.SRC_CARDS)})
    assert [tuple(r) for r in violations.collect()] == [
        ("src_clients", "last_name", "K1", 21, 20)]


def test_terminal_merge_keeps_the_first_city(spark):
    state = dimensions.empty_table(spark, "dim_terminals")
    day1 = spark.createDataFrame([("t1", "POS", "A", "x"), ("t2", "POS", "B", "x")],
                                 "terminal_id string, terminal_type string, terminal_city string, "
                                 "terminal_address string")
    day2 = spark.createDataFrame([("t1", "POS", "C", "x"), (None, "ATM", "D", "x")],
                                 day1.schema)
    state = dimensions.merge_terminal_day(state, day1, day1.select("terminal_id"))
    state = dimensions.merge_terminal_day(state, day2, day2.select("terminal_id"))
    assert Counter((r["terminal_id"], r["terminal_city"]) for r in state.collect()) == Counter(
        [("t1", "A"), (None, "D")])


def test_conform_shapes_rows_and_fails_loudly(spark):
    rows = spark.createDataFrame(
        [("P1", dt.datetime(2021, 3, 1, 10, 0, 0, 600000), "x", dt.date(2021, 3, 1))],
        "passport_num string, entry_dt timestamp_ntz, extra string, business_date date")
    out = staging.conform(rows.drop("extra"), "fact_passport_blacklist")
    assert out.columns == ["passport_num", "entry_dt", "business_date"]
    assert out.first()["entry_dt"] == dt.date(2021, 3, 1)
    report = spark.createDataFrame(
        [(dt.date(2021, 3, 1), "P" * 16, "F", "+1", "1", dt.date(2021, 3, 2))],
        schemas.WAREHOUSE["rep_fraud"].schema)
    with pytest.raises(Exception, match="rep_fraud.passport longer than 15"):
        staging.conform(report, "rep_fraud").collect()
    times = spark.createDataFrame([("dwh", "dim_cards", dt.datetime(2021, 3, 1, 23, 59, 59, 700000))],
                                  schemas.WAREHOUSE["meta_proj"].schema)
    assert staging.conform(times, "meta_proj").first()["max_update_dt"] == dt.datetime(2021, 3, 2)
