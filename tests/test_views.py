"""Report and quality views on small invented rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from fraudmart import schemas
from fraudmart.operators import owners, quality, report

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
REPORT_SCHEMA = "event_dt date, passport string, fio string, phone string, event_type string"


def test_multiset_minus_matches_counter_subtraction(spark):
    rng = random.Random(3)
    values = [(rng.choice([D1, D2, None]), rng.choice(["P1", "P2", None]), rng.choice(["F", None]),
               "+1", rng.choice(["1", "3"])) for _ in range(300)]
    left, right = values[:200], values[150:]
    got = report.multiset_minus(spark.createDataFrame(left, REPORT_SCHEMA),
                                spark.createDataFrame(right, REPORT_SCHEMA),
                                report.REPORT_KEY, "missed")
    want = Counter(left) - Counter(right)
    assert {tuple(r)[:5]: r["missed"] for r in got.collect()} == dict(want)


def test_terminal_changes(spark):
    # Made-up terminals over three daily drops.
    lines = [
        ("t1", "POS", "A", "x", "terminals_01032024.xlsx"),
        ("t2", "POS", "B", "x", "terminals_01032024.xlsx"),
        ("t3", "POS", None, "x", "terminals_01032024.xlsx"),
        ("t1", "POS", "A", "x", "terminals_02032024.xlsx"),
        ("t1", "POS", "A", "x", "terminals_02032024.xlsx"),
        ("t3", "POS", "C", "x", "terminals_02032024.xlsx"),
        ("t4", "POS", "D", "x", "terminals_02032024.xlsx"),
        ("t1", "POS", "A ", "x", "terminals_03032024.xlsx"),
        ("t4", "POS", "D", "x", "terminals_03032024.xlsx"),
        ("t4", "POS", "E", "x", "terminals_03032024.xlsx"),
    ]
    df = spark.createDataFrame(lines, schemas.TERMINAL_DROPS)
    got = Counter(tuple(r) for r in quality.terminal_drop_changes(df).collect())
    assert got == Counter([
        (D2, "t2", "removed", "B", None),
        (D2, "t3", "moved", None, "C"),
        (D2, "t4", "added", None, "D"),
        (D3, "t1", "moved", "A", "A "),
        (D3, "t3", "removed", "C", None),
        (D3, "t4", "moved", "D", None),
    ])


def test_orphans_name_the_first_missing_link(spark):
    # Made-up cards: one fully owned, one without its account, one whose
    # account has no client, and one with two rows of which one is owned.
    cards = spark.createDataFrame([("c1", "a1"), ("c2", "a9"), ("c3", "a3"), ("c4", "a9"),
                                   ("c4", "a1")], "card_num string, account_num string")
    accounts = spark.createDataFrame([("a1", None, "k1"), ("a3", None, "k9")],
                                     "account_num string, valid_to date, client string")
    clients = spark.createDataFrame([("k1",)], "client_id string")
    tx = spark.createDataFrame([("1", D1, "c1"), ("2", D1, "c2"), ("3", D1, "c3"), ("4", D1, "c4"),
                                ("5", D1, "c5"), ("6", D1, None)],
                               "trans_id string, business_date date, card_num string")
    got = {r["trans_id"]: r["missing"] for r in owners.orphans(tx, cards, accounts, clients).collect()}
    assert got == {"2": "account", "3": "client", "5": "card", "6": "card"}


def test_duplicate_keys_count_rows_and_versions(spark):
    dim = spark.createDataFrame([("c1", "a1", None, None), ("c1", "a1", None, None),
                                 ("c1", "a2", None, None), ("c2", "a1", None, None),
                                 (None, "a1", None, None), (None, "a1", None, None)],
                                schemas.WAREHOUSE["dim_cards"].schema)
    got = [tuple(r) for r in quality.duplicate_keys({"dim_cards": dim}).collect()]
    assert got == [("dim_cards", "c1", 3, 2)]
