"""Staging: raw drops and source extracts typed into warehouse shape.

For each raw input one function gives the rows that load and another those that are set
aside, so that every raw row is accounted for exactly once and a bad line never stops a
nightly load. :func:`split` gives both from one parse.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.functions.columns import (
    drop_date, drop_last_char, is_plain_decimal, longer_than, parse_amount,
    round_to_second, within_limits)
from fraudmart.schemas import RAW_LIMITS, WAREHOUSE

TRANSACTION_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt",
                       "oper_result", "terminal", "business_date")
REJECT_COLUMNS = ("transaction_id", "amount", "drop_file", "business_date", "reason")


def _transaction_reason(txn_drops: DataFrame) -> Column:
    """Why a raw transaction can't be loaded; a line read from text may bring its own reason."""
    limits = RAW_LIMITS["txn_drops"]
    too_long = F.lit(False)
    for name, limit in limits.items():
        too_long = too_long | longer_than(name, limit)
    reason = (F.when(~is_plain_decimal("amount"), F.lit("amount"))
              .when(too_long, F.lit("length")))
    return F.coalesce("problem", reason) if "problem" in txn_drops.columns else reason


def _business_date(drops: DataFrame) -> Column:
    """The date in the name of a line's file, unless the lines already have it."""
    return F.col("business_date") if "business_date" in drops.columns else drop_date("drop_file")


class Outcome(NamedTuple):
    """How raw rows are staged: which ones load, and the columns of those and of the others."""
    loads: Column
    staged: dict[str, Column]
    aside: dict[str, Column]


def _transactions(txn_drops: DataFrame) -> Outcome:
    reason, day = _transaction_reason(txn_drops), _business_date(txn_drops)
    return Outcome(
        reason.isNull(),
        {"trans_id": F.col("transaction_id").cast("string"), "trans_date": round_to_second("trans_date"),
         "card_num": F.col("card_num"), "oper_type": F.col("oper_type"), "amt": parse_amount("amount"),
         "oper_result": F.col("oper_result"), "terminal": F.col("terminal"), "business_date": day},
        {"transaction_id": F.col("transaction_id"), "amount": F.col("amount"),
         "drop_file": F.col("drop_file"), "business_date": day, "reason": reason})


def _drop_lines(raw: str, columns: tuple[str, ...]) -> Callable[[DataFrame], Outcome]:
    def outcome(drops: DataFrame) -> Outcome:
        day = {"business_date": _business_date(drops)}
        return Outcome(within_limits(RAW_LIMITS[raw]), {c: F.col(c) for c in columns} | day,
                       {c: F.col(c) for c in drops.columns} | day)
    return outcome


# What says when a row of an extract holds, if the extract has several states.
STATE_COLUMNS = ("business_date", "known_from", "known_until")


def _state(extract: DataFrame) -> dict[str, Column]:
    return {c: F.col(c) for c in STATE_COLUMNS if c in extract.columns}


def _extract(raw: str, renamed: dict[str, str]) -> Callable[[DataFrame], Outcome]:
    """Rows of a source extract; ``update_dt`` takes the source's ``create_dt``."""
    def outcome(extract: DataFrame) -> Outcome:
        columns = {new: F.col(old) for new, old in renamed.items()}
        return Outcome(within_limits(RAW_LIMITS[raw]), columns | _state(extract),
                       {c: F.col(c) for c in extract.columns})
    return outcome


def _cards(src_cards: DataFrame) -> Outcome:
    card = drop_last_char("card_num")
    columns = {"card_num": card, "account_num": F.col("account"), "update_dt": F.col("create_dt")}
    columns |= _state(src_cards)
    return Outcome(~longer_than(card, 20) & ~longer_than("account", 20), columns, columns)


_CLIENT = ("client_id", "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
           "passport_valid_to", "phone")
OUTCOMES: dict[str, Callable[[DataFrame], Outcome]] = {
    "txn_drops": _transactions,
    "blacklist_drops": _drop_lines("blacklist_drops", ("passport_num", "entry_dt")),
    "terminal_drops": _drop_lines("terminal_drops", (
        "terminal_id", "terminal_type", "terminal_city", "terminal_address")),
    "src_clients": _extract("src_clients", {c: c for c in _CLIENT} | {"update_dt": "create_dt"}),
    "src_accounts": _extract("src_accounts", {
        "account_num": "account", "valid_to": "valid_to", "client": "client", "update_dt": "create_dt"}),
    "src_cards": _cards,
}


def staged(rows: DataFrame, raw: str) -> DataFrame:
    """The rows of a raw input that load, in the shape of its staging table."""
    outcome = OUTCOMES[raw](rows)
    return rows.where(outcome.loads).select(*[c.alias(n) for n, c in outcome.staged.items()])


def set_aside(rows: DataFrame, raw: str) -> DataFrame:
    """The rows of a raw input that don't load."""
    outcome = OUTCOMES[raw](rows)
    return rows.where(~outcome.loads).select(*[c.alias(n) for n, c in outcome.aside.items()])


class Split(NamedTuple):
    """All rows of a raw input, parsed once. ``loads`` tells which ones load, and ``staged`` and
    ``aside`` name the columns that count for them and for the others."""
    rows: DataFrame
    staged: list[str]
    aside: list[str]


def split(rows: DataFrame, raw: str) -> Split:
    """The rows of :func:`staged` and :func:`set_aside` together, for one write."""
    outcome = OUTCOMES[raw](rows)
    judged = rows.withColumn("loads", outcome.loads)

    def value(name: str) -> Column:
        one, other = outcome.staged.get(name), outcome.aside.get(name)
        if one is None:
            return F.when(~F.col("loads"), other)
        if other is None:
            return F.when(F.col("loads"), one)
        # A value that both have is computed once for all rows.
        return one if str(one) == str(other) else F.when(F.col("loads"), one).otherwise(other)

    values = [value(n).alias(n) for n in {**outcome.staged, **outcome.aside}]
    return Split(judged.select("loads", *values), list(outcome.staged), list(outcome.aside))


def stage_transactions(txn_drops: DataFrame) -> DataFrame:
    """Valid raw transaction rows as typed fact rows, repeats kept.

    The id stays text (leading zeros matter), the time is rounded to the
    second, the decimal-comma amount becomes ``decimal(18,2)``, and
    ``business_date`` comes from the drop's file name.
    """
    return staged(txn_drops, "txn_drops")


def quarantine_transactions(txn_drops: DataFrame) -> DataFrame:
    """Raw transaction rows that fail validation, with the reason.

    ``amount`` when the amount is no plain decimal number (checked first),
    else ``length`` when a text column exceeds its warehouse column. Lines read from
    text files may also be set aside as ``line`` or ``time``.
    """
    return set_aside(txn_drops, "txn_drops")


def stage_blacklist(blacklist_drops: DataFrame) -> DataFrame:
    """Blacklist rows in warehouse column order (passport first), repeats kept."""
    return staged(blacklist_drops, "blacklist_drops")


def blacklist_rejects(blacklist_drops: DataFrame) -> DataFrame:
    return set_aside(blacklist_drops, "blacklist_drops")


def stage_terminals(terminal_drops: DataFrame) -> DataFrame:
    """Terminal snapshot lines within the length limits, unchanged."""
    return staged(terminal_drops, "terminal_drops")


def terminal_rejects(terminal_drops: DataFrame) -> DataFrame:
    return set_aside(terminal_drops, "terminal_drops")


def stage_clients(src_clients: DataFrame) -> DataFrame:
    """Client extract in warehouse shape; ``update_dt`` takes the source's
    ``create_dt`` and the source's own ``update_dt`` is dropped."""
    return staged(src_clients, "src_clients")


def client_rejects(src_clients: DataFrame) -> DataFrame:
    return set_aside(src_clients, "src_clients")


def stage_accounts(src_accounts: DataFrame) -> DataFrame:
    """Account extract renamed to warehouse columns (``account_num``)."""
    return staged(src_accounts, "src_accounts")


def account_rejects(src_accounts: DataFrame) -> DataFrame:
    return set_aside(src_accounts, "src_accounts")


def stage_cards(src_cards: DataFrame) -> DataFrame:
    """Card extract with the source's padding character removed.

    The last character goes whatever it is: the source pads card numbers
    with one blank, and a number stored without it loses a digit.
    """
    return staged(src_cards, "src_cards")


def card_rejects(src_cards: DataFrame) -> DataFrame:
    return set_aside(src_cards, "src_cards")


def length_violations(inputs: dict[str, DataFrame]) -> DataFrame:
    """Every raw or source value longer than the warehouse column it feeds.

    One row per (input row, column); the input's first column is the row key.
    Each input is scanned once: rows with any violation are kept, and their
    violations are exploded into rows.
    """
    parts = []
    for table, limits in RAW_LIMITS.items():
        df = inputs[table]
        first = df.columns[0]
        any_long = F.lit(False)
        found = []
        for column, limit in limits.items():
            any_long = any_long | longer_than(column, limit)
            found.append(F.when(longer_than(column, limit), F.struct(
                F.lit(column).alias("column_name"),
                F.length(column).cast("int").alias("length"),
                F.lit(limit).cast("int").alias("max_length"))))
        parts.append(
            df.where(any_long)
            .select(F.lit(table).alias("table_name"),
                    F.col(first).cast("string").alias("row_key"),
                    F.explode(F.filter(F.array(*found), lambda v: v.isNotNull())).alias("v"))
            .select("table_name", "v.column_name", "row_key", "v.length", "v.max_length"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the exact shape of a warehouse table, as an insert would make it.

    Columns come in the table's order and are cast to its types, times are
    rounded to the second, and a value longer than its ``varchar(n)`` column
    fails the job with the table and column named: a guard for writes whose
    rows were validated before, so that a breach is loud, never truncated.
    Extra columns of ``df`` (such as a partition column) are kept at the end.
    """
    spec = WAREHOUSE[table]
    columns = []
    for c in spec.columns:
        value = F.col(c.name).cast(c.dtype)
        if isinstance(c.dtype, T.TimestampNTZType):
            value = round_to_second(value)
        if c.max_length:
            value = F.when(longer_than(value, c.max_length), F.raise_error(F.concat(
                F.lit(f"{table}.{c.name} longer than {c.max_length}: "), value))).otherwise(value)
        columns.append(value.alias(c.name))
    extra = [name for name in df.columns if name not in {c.name for c in spec.columns}]
    return df.select(*columns, *extra)
