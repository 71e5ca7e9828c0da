"""Queries over the month of drops read as one batch.

Each function takes a session and the folder holding the six raw inputs as
Parquet, and returns a DataFrame. Only business dates and the busiest cards are
collected. The business-date defaults (the latest drop for terminals and the
blacklist, its next midnight as run time) are derived from the drops themselves.

Queries that load a table write it to the warehouse folder ``root``, or to a new
one, and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.functions.columns import full_name, ntz
from fraudmart.operators import (
    cleaning, dimensions, evidence, owners, quality, report, rules, staging)
from fraudmart.operators.sequence import heavy_keys
from fraudmart.plans import warehouse as wh
from fraudmart.plans.inputs import (
    DROP_KINDS, STAGED, MonthBatch, dated_files, earliest_business_date, read_inputs, with_dates)
from fraudmart.session import new_work_dir
from fraudmart.sources.drops import drop_inventory

DAY_SPAN = 86_400
# Cards created before this date form the existing dimension the insert-only
# merge is applied to.
EXISTING_CARDS_BEFORE = dt.datetime(2023, 1, 1)


def month(spark: SparkSession, folder: str, **options) -> MonthBatch:
    return MonthBatch(spark, read_inputs(spark, folder), **options)


def _load(rows: DataFrame, root: str | None, table: str) -> DataFrame:
    return wh.load(rows, root or new_work_dir(rows.sparkSession, table), table)


# Staging ---------------------------------------------------------------------

def _stage(spark: SparkSession, folder: str, root: str | None, raw: str,
           tables: tuple[str, str] | None = None) -> wh.Run:
    """Load a raw input: the rows that fit and, beside them, those set aside."""
    run = wh.Run(spark, root or new_work_dir(spark, raw))
    rows = read_inputs(spark, folder)[raw]
    if raw in DROP_KINDS:
        rows = with_dates(rows, dated_files(rows))
    run.write_split(staging.split(rows, raw), *(tables or STAGED[raw]))
    run.commit()
    return run


FACT = ("fact_transactions", "quarantine_transactions")


def staged_month(spark: SparkSession, folder: str, **options) -> MonthBatch:
    """The month's batch with its transactions staged first, so that several rules parse them once."""
    batch = month(spark, folder, **options)
    batch.transactions = _stage(spark, folder, None, "txn_drops", FACT).read(FACT[0])
    batch.heavy_cards = heavy_keys(batch.transactions, "card_num", "trans_date", "trans_id")
    return batch


def stage_transactions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The transaction fact; the lines that it leaves out are loaded with it."""
    return _stage(spark, folder, root, "txn_drops", FACT).read(FACT[0])


def quarantine_transactions(spark: SparkSession, folder: str,
                            root: str | None = None) -> DataFrame:
    """The lines that the transaction fact leaves out; the fact is loaded with them."""
    return _stage(spark, folder, root, "txn_drops", FACT).read(FACT[1])


def stage_blacklist(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    tables = ("fact_passport_blacklist", "quarantine_blacklist")
    return _stage(spark, folder, root, "blacklist_drops", tables).read(tables[0])


def stage_terminals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _stage(spark, folder, root, "terminal_drops").read("stg_terminals")


def stage_clients(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _stage(spark, folder, root, "src_clients").read("stg_clients")


def stage_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _stage(spark, folder, root, "src_accounts").read("stg_accounts")


def stage_cards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _stage(spark, folder, root, "src_cards").read("stg_cards")


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return staging.length_violations(read_inputs(spark, folder))


def select_drops(spark: SparkSession, folder: str,
                 business_date: dt.date | None = None) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return drop_inventory(inputs["txn_drops"], inputs["terminal_drops"],
                          inputs["blacklist_drops"], business_date=business_date)


# Dimensions ------------------------------------------------------------------

def dim_clients_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _load(month(spark, folder).clients, root, "dim_clients")


def dim_accounts_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _load(month(spark, folder).accounts, root, "dim_accounts")


def dim_cards_build(spark: SparkSession, folder: str, run_ts: dt.datetime | None = None,
                    root: str | None = None) -> DataFrame:
    return _load(month(spark, folder, run_ts=run_ts).cards, root, "dim_cards")


def dim_terminals_build(spark: SparkSession, folder: str,
                        business_date: dt.date | None = None,
                        root: str | None = None) -> DataFrame:
    return _load(month(spark, folder, snapshot_date=business_date).terminals, root,
                 "dim_terminals")


def dim_insert_new(spark: SparkSession, folder: str,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Staged cards merged into the cards created before 2023.

    The new state always goes to a new folder, never over the table that it is made from.
    """
    batch = month(spark, folder, run_ts=run_ts)
    existing = batch.cards.where(F.col("create_dt") < ntz(EXISTING_CARDS_BEFORE))
    staged = staging.stage_cards(batch.inputs["src_cards"])
    return _load(dimensions.insert_new(existing, staged, "dim_cards", batch.run_ts), None,
                 "dim_cards")


def dim_delete_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The first day's terminal dimension, minus terminals missing from the
    latest day's drop."""
    batch = month(spark, folder)
    first_day = earliest_business_date(batch.inputs["terminal_drops"])
    keys = batch.terminal_drop(batch.snapshot_date).select("terminal_id")
    return dimensions.delete_missing(batch.terminals_on(first_day), keys, "dim_terminals")


def load_marks(spark: SparkSession, folder: str,
               business_date: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Seed the four marks, then advance each from its own staging rows."""
    batch = month(spark, folder, snapshot_date=business_date)
    tables = list(dimensions.DIMENSION_KEYS)
    meta = dimensions.seed_marks(spark, dimensions.empty_table(spark, "meta_proj"), tables)
    staged = {
        "dim_terminals": staging.stage_terminals(batch.terminal_drop(batch.snapshot_date)),
        "dim_cards": staging.stage_cards(batch.inputs["src_cards"]),
        "dim_accounts": staging.stage_accounts(batch.inputs["src_accounts"]),
        "dim_clients": staging.stage_clients(batch.inputs["src_clients"]),
    }
    for table in tables:
        meta = dimensions.advance_mark(meta, staged[table], table)
    return _load(meta, root, "meta_proj")


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return quality.duplicate_keys({"dim_clients": batch.clients, "dim_accounts": batch.accounts,
                                   "dim_cards": batch.cards, "dim_terminals": batch.terminals})


def terminal_drop_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.terminal_drop_changes(read_inputs(spark, folder)["terminal_drops"])


# Owners and evidence ------------------------------------------------------------

def card_owners(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return owners.card_owners(batch.transactions, batch.owner_rows)


def client_fio(spark: SparkSession, folder: str) -> DataFrame:
    return month(spark, folder).clients.select("client_id", full_name().alias("fio"))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return owners.orphans(batch.transactions, batch.cards, batch.accounts, batch.clients)


def blacklisted_payments(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.blacklisted_payments(batch.transactions, batch.owner_rows, batch.blacklist)


def expired_account_payments(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.expired_account_payments(batch.transactions, batch.owner_rows)


def expired_passport_payments(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.expired_passport_payments(batch.transactions, batch.owner_rows)


def unknown_terminal_transactions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return quality.unknown_terminal_transactions(
        staging.stage_transactions(inputs["txn_drops"]),
        staging.stage_terminals(inputs["terminal_drops"]))


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_transactions(stage_transactions(spark, folder))


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_transactions(read_inputs(spark, folder)["txn_drops"])


# Sequences ---------------------------------------------------------------------

def card_lags(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.card_lags(batch.transactions, heavy=batch.heavy_cards).select(
        "trans_id", "card_num", "trans_date", "amt", "oper_result", "amt_1", "amt_2", "amt_3",
        "result_1", "result_2", "result_3", "trans_date_3")


def city_hop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    pairs = rules.hop_pairs(batch.transactions, batch.terminals, heavy=batch.heavy_cards)
    return pairs.select("trans_id", "card_num", "trans_date", "terminal_city", "prev_city",
                        "prev_trans_date",
                        F.timestamp_diff("SECOND", "prev_trans_date", "trans_date")
                        .alias("gap_seconds"))


# The four rules and the report ----------------------------------------------------

def fraud_invalid_passport(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.invalid_passport(batch.transactions, batch.owner_rows, batch.blacklist)


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.expired_account(batch.transactions, batch.owner_rows)


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows,
                          heavy=batch.heavy_cards)


def fraud_city_hop_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows, gap="elapsed",
                          heavy=batch.heavy_cards)


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.amount_probing(batch.transactions, batch.owner_rows, heavy=batch.heavy_cards)


def fraud_amount_probing_day_span(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.amount_probing(batch.transactions, batch.owner_rows, max_span=DAY_SPAN,
                                heavy=batch.heavy_cards)


def fraud_amount_probing_success_last(spark: SparkSession, folder: str) -> DataFrame:
    batch = month(spark, folder)
    return rules.amount_probing(batch.transactions, batch.owner_rows,
                                pattern=rules.PROBING_SUCCESS_LAST, heavy=batch.heavy_cards)


def month_report(batch: MonthBatch) -> DataFrame:
    """All four rules over the month, in the report's shape."""
    tx, who = batch.transactions, batch.owner_rows
    daily = rules.daily_first_success(tx)
    return report.fraud_report({
        "invalid_passport": rules.invalid_passport(tx, who, batch.blacklist, daily=daily),
        "expired_account": rules.expired_account(tx, who, daily=daily),
        "city_hop": rules.city_hop(tx, batch.terminals, who, heavy=batch.heavy_cards),
        "amount_probing": rules.amount_probing(tx, who, heavy=batch.heavy_cards),
    }, batch.run_ts)


def fraud_report(spark: SparkSession, folder: str,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    return month_report(staged_month(spark, folder, run_ts=run_ts))


def report_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Hits that appear or vanish once blanks, case and repeated lines no longer matter."""
    raw = staged_month(spark, folder)
    clean = MonthBatch(spark, {n: cleaning.cleaned(rows, n) for n, rows in raw.inputs.items()})
    run = wh.Run(spark, new_work_dir(spark, "cleaned"))
    clean.transactions = run.write(cleaning.first_sent(
        staging.stage_transactions(clean.inputs["txn_drops"])), FACT[0])
    clean.heavy_cards = heavy_keys(clean.transactions, "card_num", "trans_date", "trans_id")
    clean.blacklist = cleaning.as_stored(clean.blacklist, clean.clients)
    hit = ("event_dt", "passport", "fio", "phone", "event_type")
    counted = [month_report(batch).select(*hit, F.lit(n).alias("clean")) for n, batch in enumerate((raw, clean))]
    return counted[0].union(counted[1]).groupBy(*hit).agg(
        F.count_if(F.col("clean") == 0).alias("hits_raw"),
        F.count_if(F.col("clean") == 1).alias("hits_clean")).where("hits_raw <> hits_clean")


def fraud_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return report.hit_counts(fraud_report(spark, folder))


# Data-quality views of this library's own ----------------------------------------

def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_summary(read_inputs(spark, folder))


def busy_cards(spark: SparkSession, folder: str) -> DataFrame:
    return quality.busy_cards(stage_transactions(spark, folder))


# Where a hit may come from --------------------------------------------------------

def terminal_city_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.terminal_city_history(read_inputs(spark, folder)["terminal_drops"])


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals where cards paid before city-hop or probing fraud hit them."""
    batch = staged_month(spark, folder)
    return evidence.purchase_points(
        batch.transactions,
        rules.city_hop(batch.transactions, batch.terminals, batch.owner_rows,
                       heavy=batch.heavy_cards),
        rules.amount_probing(batch.transactions, batch.owner_rows, heavy=batch.heavy_cards))
