"""The four rules on the invented bank: every boundary case, both gap modes,
both probing orders, and the report keeping hits that collide after the date
cast."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudmart.operators import report, rules
from fraudmart.plans.inputs import MonthBatch
from tests import fixture_bank as bank


@pytest.fixture(scope="module")
def batch(spark):
    return MonthBatch(spark, bank.raw_inputs(spark))


def _hits(df, event_type):
    return Counter((event_type, r["event_ts"], r["passport"], r["fio"], r["phone"])
                   for r in df.collect())


def _expected(*types):
    return Counter((t, bank.ts(e), p, f, ph) for t, e, p, f, ph in bank.EXPECTED if t in types)


def test_amount_keeps_every_cent(batch):
    amounts = {r["trans_id"]: r["amt"] for r in batch.transactions.collect()}
    assert str(amounts["03"]) == "131072.01"


def test_invalid_passport(batch):
    got = _hits(rules.invalid_passport(batch.transactions, batch.owner_rows, batch.blacklist), "1")
    assert got == _expected("1")


def test_expired_account(batch):
    got = _hits(rules.expired_account(batch.transactions, batch.owner_rows), "2")
    assert got == _expected("2")


def test_city_hop_hour_field(batch):
    got = _hits(rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows), "3")
    assert got == _expected("3")


def test_city_hop_elapsed_drops_the_day_long_gap(batch):
    got = _hits(rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows,
                               gap="elapsed"), "3")
    expected = _expected("3")
    del expected[("3", bank.ts("2021-03-02 11:30:00"), "pass6", "Foxtrot F X", "+6")]
    assert got == expected


def test_city_hop_rejects_unknown_gap(batch):
    with pytest.raises(ValueError):
        rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows, gap="minutes")


def test_amount_probing(batch):
    got = _hits(rules.amount_probing(batch.transactions, batch.owner_rows), "4")
    assert got == _expected("4")


def test_amount_probing_success_last(batch):
    got = _hits(rules.amount_probing(batch.transactions, batch.owner_rows,
                                     pattern=rules.PROBING_SUCCESS_LAST), "4")
    assert got == Counter([("4", bank.ts("2021-03-01 18:03:00"), "pass8", "Hotel H X", "+8")])


def test_split_sequences_give_the_same_hits(batch):
    """Forcing every card through the split path changes nothing."""
    plain = rules.amount_probing(batch.transactions, batch.owner_rows).collect()
    split = rules.amount_probing(batch.transactions, batch.owner_rows, split_rows=1).collect()
    assert Counter(map(tuple, plain)) == Counter(map(tuple, split))
    hop = rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows, split_rows=2)
    assert _hits(hop, "3") == _expected("3")


def test_report_keeps_colliding_rows(batch):
    tx, who = batch.transactions, batch.owner_rows
    rep = report.fraud_report({
        "invalid_passport": rules.invalid_passport(tx, who, batch.blacklist),
        "expired_account": rules.expired_account(tx, who),
        "city_hop": rules.city_hop(tx, batch.terminals, who),
        "amount_probing": rules.amount_probing(tx, who),
    }, dt.datetime(2021, 3, 2))
    rows = Counter(tuple(r) for r in rep.collect())
    assert sum(rows.values()) == len(bank.EXPECTED)
    assert rows[(dt.date(2021, 3, 1), "pass7", "Golf G X", "+7", "4", dt.date(2021, 3, 2))] == 2
    assert rows[(dt.date(2021, 3, 1), "pass5", "Эхо Е Х", "+5", "3", dt.date(2021, 3, 2))] == 2
    counts = {(r["event_dt"], r["event_type"]): (r["hits"], r["persons"])
              for r in report.hit_counts(rep).collect()}
    assert counts[(dt.date(2021, 3, 1), "4")] == (2, 1)


def test_per_date_runs_match_single_runs(spark, batch):
    """Keying a rule by business date equals running it once per date."""
    tx = batch.transactions.unionByName(
        batch.transactions.withColumn("business_date", F.lit(dt.date(2021, 3, 2))))
    blacklist = batch.blacklist.unionByName(
        batch.blacklist.withColumn("business_date", F.lit(dt.date(2021, 3, 2))))
    keyed = rules.invalid_passport(tx, batch.owner_rows, blacklist, by=("business_date",))
    per_day = Counter((r["business_date"], r["event_ts"], r["passport"]) for r in keyed.collect())
    single = [(r["event_ts"], r["passport"]) for r in
              rules.invalid_passport(batch.transactions, batch.owner_rows,
                                     batch.blacklist).collect()]
    assert per_day == Counter([(day, e, p) for day in (dt.date(2021, 3, 1), dt.date(2021, 3, 2))
                               for e, p in single])


DAY1, DAY2 = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
# An invented list of two dates: t1 moves, t2 is listed twice, t3 has no city and goes, and one has no id.
LISTED = [(DAY1, "t1", "A"), (DAY2, "t1", "B"), (DAY1, "t2", "C"), (DAY1, "t2", "C"), (DAY1, "t2", "D"),
          (DAY2, "t2", "C"), (DAY1, "t3", None), (DAY1, None, "E")]


@pytest.mark.parametrize("most", [0, 1000])
def test_payments_find_every_line_of_their_terminal(spark, most):
    listed = spark.createDataFrame(LISTED, "business_date date, terminal string, terminal_city string")
    paid = [(d, t) for d in (DAY1, DAY2, None) for t in ("t1", "t2", "t3", "t4", None)]
    payments = spark.createDataFrame(paid, "business_date date, terminal string")
    got = rules.at_terminals(payments, listed, ["business_date"], most).select(
        "business_date", "terminal", "terminal_city")
    assert Counter(map(tuple, got.collect())) == Counter(r for r in LISTED if r[1])


def test_payments_are_not_moved_to_look_up_terminals(spark):
    terminals = spark.createDataFrame([(DAY1, "t1", "A")], "business_date date, terminal_id string, terminal_city string")
    paid = spark.createDataFrame([(DAY1, "1", bank.ts("2021-03-01 10:00:00"), "c", "SUCCESS", "t1")],
                                 "business_date date, trans_id string, trans_date timestamp_ntz, card_num string, "
                                 "oper_result string, terminal string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rules.hop_pairs(paid, terminals, by=("business_date",))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("pattern", [rules.PROBING_PATTERN, rules.PROBING_SUCCESS_LAST,
                                     ("SUCCESS", "REJECT", "SUCCESS", "REJECT")])
def test_cards_that_may_be_probed_are_all_kept(spark, pattern):
    # Made-up cards: c0 to c199 have six transactions in a few minutes, with amounts that often fall.
    draw = random.Random(7)
    rows = [(f"{card}-{n}", f"c{card}" if card else None, bank.ts("2021-03-01 10:00:00")
             + dt.timedelta(seconds=150 * n + draw.randrange(300)),
             Decimal(draw.randrange(1, 9) + 9 * (6 - n)), draw.choice(["SUCCESS", "REJECT", "REJECT", None]))
            for card in range(200) for n in range(6)]
    tx = spark.createDataFrame(rows, "trans_id string, card_num string, trans_date timestamp_ntz, "
                                     "amt decimal(18,2), oper_result string")
    kept = rules.maybe_probed(tx, pattern)
    fired = [sorted(r["trans_id"] for r in rules.firing_probes(t, pattern).collect()) for t in (tx, kept)]
    assert fired[0] and fired[0] == fired[1]
    assert kept.count() < tx.count() == rules.maybe_probed(tx, pattern, most=0).count()
