"""A small invented bank whose 39 transactions pin every rule boundary.

All names, passports and card numbers below are made up for the tests. The
transactions span two days on purpose, to reach the hour-field case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fraudmart import schemas

DAY = dt.date(2021, 3, 1)
STAMP = "01032021"


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


CREATED = dt.datetime(2020, 1, 1)

CLIENTS = [
    ("cl1", "Alfa", "A", "X", "pass1", "2021-03-01", "+1"),
    ("cl2", "Bravo", "B", None, "pass2", None, "+2"),
    ("cl3", "Charlie", "C", "X", "pass3", None, "+3"),
    ("cl4", "Delta", "D", "X", "pass4", "2020-01-01", "+4"),
    ("cl5", "Эхо", "Е", "Х", "pass5", None, "+5"),
    ("cl6", "Foxtrot", "F", "X", "pass6", None, "+6"),
    ("cl7", "Golf", "G", "X", "pass7", None, "+7"),
    ("cl8", "Hotel", "H", "X", "pass8", "2030-01-01", "+8"),
]
ACCOUNTS = [
    ("acc1", "2030-01-01", "cl1"), ("acc2", None, "cl2"), ("acc3a", "2021-02-28", "cl3"),
    ("acc3b", "2021-03-01", "cl3"), ("acc4", "2020-01-01", "cl4"), ("acc5", "2030-01-01", "cl5"),
    ("acc6", "2030-01-01", "cl6"), ("acc7", "2030-01-01", "cl7"), ("acc8", "2030-01-01", "cl8"),
]
CARDS = [
    ("card1 ", "acc1"), ("card2 ", "acc2"), ("card3a ", "acc3a"), ("card3b ", "acc3b"),
    ("card4 ", "acc4"), ("card5a ", "acc5"), ("card5b ", "acc5"), ("card6 ", "acc6"),
    ("card7 ", "acc7"), ("card8 ", "acc8"),
]
TERMINALS = [("term1", "Москва"), ("term2", "Москва"), ("term3", "Казань"), ("term4", None)]
BLACKLIST = [("2021-03-03", "pass2"), ("2021-03-04", "pass2"), ("2021-03-01", None)]
TRANSACTIONS = [
    ("01", "2021-03-01 00:00:00", "100,00", "card1", "PAYMENT", "SUCCESS", "term1"),
    ("02", "2021-03-01 00:00:01", "100,00", "card1", "PAYMENT", "SUCCESS", "term2"),
    ("03", "2021-03-01 09:00:00", "131072,01", "card2", "DEPOSIT", "SUCCESS", "term1"),
    ("04", "2021-03-01 09:10:00", "5,00", "card2", "PAYMENT", "SUCCESS", "term4"),
    ("05", "2021-03-01 08:00:00", "10,00", "card3a", "PAYMENT", "SUCCESS", "term1"),
    ("06", "2021-03-01 07:00:00", "10,00", "card3b", "PAYMENT", "SUCCESS", "term1"),
    ("07", "2021-03-01 12:00:00", "10,00", "card4", "PAYMENT", "REJECT", "term1"),
    ("08", "2021-03-01 10:00:00", "10,00", "card5a", "PAYMENT", "SUCCESS", "term1"),
    ("09", "2021-03-01 10:59:59", "10,00", "card5a", "PAYMENT", "SUCCESS", "term3"),
    ("10", "2021-03-01 11:10:00", "10,00", "card5a", "PAYMENT", "SUCCESS", "term1"),
    ("11", "2021-03-01 13:00:00", "10,00", "card5b", "PAYMENT", "SUCCESS", "term1"),
    ("12", "2021-03-01 13:10:00", "10,00", "card5b", "PAYMENT", "REJECT", "term3"),
    ("13", "2021-03-01 13:20:00", "10,00", "card5b", "PAYMENT", "SUCCESS", "term9"),
    ("14", "2021-03-01 13:30:00", "10,00", "card5b", "PAYMENT", "SUCCESS", "term3"),
    ("15", "2021-03-01 10:00:00", "10,00", "card6", "PAYMENT", "SUCCESS", "term1"),
    ("16", "2021-03-01 11:00:00", "10,00", "card6", "PAYMENT", "SUCCESS", "term3"),
    ("17", "2021-03-02 11:30:00", "10,00", "card6", "PAYMENT", "SUCCESS", "term1"),
    ("18", "2021-03-01 14:00:00", "400,00", "card7", "WITHDRAW", "SUCCESS", "term1"),
    ("19", "2021-03-01 14:05:00", "300,00", "card7", "WITHDRAW", "REJECT", "term1"),
    ("20", "2021-03-01 14:10:00", "200,00", "card7", "WITHDRAW", "REJECT", "term1"),
    ("21", "2021-03-01 14:20:00", "100,00", "card7", "WITHDRAW", "REJECT", "term1"),
    ("22", "2021-03-01 15:00:00", "40,00", "card7", "DEPOSIT", "SUCCESS", "term1"),
    ("23", "2021-03-01 15:01:00", "30,00", "card7", "PAYMENT", "REJECT", "term1"),
    ("24", "2021-03-01 15:02:00", "20,00", "card7", "PAYMENT", "REJECT", "term9"),
    ("25", "2021-03-01 15:03:00", "10,00", "card7", "PAYMENT", "REJECT", "term1"),
    ("26", "2021-03-01 14:00:00", "400,00", "card8", "WITHDRAW", "SUCCESS", "term1"),
    ("27", "2021-03-01 14:05:00", "300,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("28", "2021-03-01 14:10:00", "200,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("29", "2021-03-01 14:20:01", "100,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("30", "2021-03-01 16:00:00", "400,00", "card8", "WITHDRAW", "SUCCESS", "term1"),
    ("31", "2021-03-01 16:01:00", "300,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("32", "2021-03-01 16:02:00", "300,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("33", "2021-03-01 16:03:00", "100,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("34", "2021-03-01 18:00:00", "900,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("35", "2021-03-01 18:01:00", "800,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("36", "2021-03-01 18:02:00", "700,00", "card8", "WITHDRAW", "REJECT", "term1"),
    ("37", "2021-03-01 18:03:00", "600,00", "card8", "WITHDRAW", "SUCCESS", "term1"),
    ("38", "2021-03-01 19:00:00", "10,00", "card99", "PAYMENT", "SUCCESS", "term1"),
    ("39", "2021-03-01 19:05:00", "10,00", "card99", "PAYMENT", "SUCCESS", "term3"),
]

# The expected hits with default parameters: (event_type, event_ts, passport, fio, phone).
EXPECTED = [
    ("1", "2021-03-01 00:00:01", "pass1", "Alfa A X", "+1"),
    ("1", "2021-03-01 09:00:00", "pass2", None, "+2"),
    ("2", "2021-03-01 07:00:00", "pass3", "Charlie C X", "+3"),
    ("3", "2021-03-01 10:59:59", "pass5", "Эхо Е Х", "+5"),
    ("3", "2021-03-01 13:30:00", "pass5", "Эхо Е Х", "+5"),
    ("3", "2021-03-02 11:30:00", "pass6", "Foxtrot F X", "+6"),
    ("4", "2021-03-01 14:20:00", "pass7", "Golf G X", "+7"),
    ("4", "2021-03-01 15:03:00", "pass7", "Golf G X", "+7"),
]


def raw_inputs(spark: SparkSession) -> dict[str, DataFrame]:
    """The bank as the six raw inputs, all drops dated 1 March 2021."""
    return {
        "txn_drops": spark.createDataFrame(
            [(i, ts(t), a, c, o, r, term, f"transactions_{STAMP}.txt")
             for i, t, a, c, o, r, term in TRANSACTIONS], schemas.TXN_DROPS),
        "terminal_drops": spark.createDataFrame(
            [(tid, "POS", city, "made-up street 1", f"terminals_{STAMP}.xlsx")
             for tid, city in TERMINALS], schemas.TERMINAL_DROPS),
        "blacklist_drops": spark.createDataFrame(
            [(d(day), p, f"passport_blacklist_{STAMP}.xlsx") for day, p in BLACKLIST],
            schemas.BLACKLIST_DROPS),
        "src_clients": spark.createDataFrame(
            [(cid, last, first, pat, dt.date(1990, 1, 1), p, d(valid), phone, CREATED, None)
             for cid, last, first, pat, p, valid, phone in CLIENTS], schemas.SRC_CLIENTS),
        "src_accounts": spark.createDataFrame(
            [(acc, d(valid), client, CREATED, None) for acc, valid, client in ACCOUNTS],
            schemas.SRC_ACCOUNTS),
        "src_cards": spark.createDataFrame(
            [(card, acc, CREATED, None) for card, acc in CARDS], schemas.SRC_CARDS),
    }
