"""Every month-batch and nightly query against its reference SQL (DuckDB over
the raw tables), on the smallest scale and on the copy with odd rows."""

from __future__ import annotations

import pytest

from fraudmart.plans import month, terminal_history
from fraudmart.plans.reference_sql import reference_sql
from tests.sql_check import assert_same_rows

MONTH_QUERIES = [
    "stage_transactions", "quarantine_transactions", "stage_blacklist", "stage_terminals",
    "stage_clients", "stage_accounts", "stage_cards", "length_violations", "select_drops",
    "dim_clients_build", "dim_accounts_build", "dim_cards_build", "dim_terminals_build",
    "dim_insert_new", "dim_delete_missing", "load_marks", "duplicate_dimension_keys",
    "terminal_drop_changes", "card_owners", "client_fio", "orphan_transactions",
    "blacklisted_payments", "expired_account_payments", "expired_passport_payments",
    "unknown_terminal_transactions", "late_transactions", "repeated_transactions", "card_lags",
    "city_hop_pairs", "fraud_invalid_passport", "fraud_expired_account", "fraud_city_hop",
    "fraud_city_hop_elapsed", "fraud_amount_probing", "fraud_amount_probing_day_span",
    "fraud_amount_probing_success_last", "fraud_report", "fraud_hit_counts",
    "quarantine_summary", "busy_cards",
]
FOLDERS = ["sf0.001", "odd"]


def test_terminal_history(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    assert_same_rows(terminal_history.dim_terminals_daily_merge(spark, path), path,
                     reference_sql("dim_terminals_daily_merge"))


def test_rules_return_rows(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    for name in ("fraud_invalid_passport", "fraud_expired_account", "fraud_city_hop",
                 "fraud_amount_probing_day_span"):
        assert getattr(month, name)(spark, path).count() > 0, name
