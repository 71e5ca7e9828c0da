"""Schemas of the raw inputs and of the eighteen warehouse tables.

Raw drops are bound by position, so the order of the fields below is the order
of the columns in the files. Warehouse columns carry a length limit where the
warehouse declares ``varchar(n)``; ``None`` means no limit applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
AMOUNT = T.DecimalType(18, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw transaction file: every column read as text, in file order.
TRANSACTION_FILE = struct(
    ("transaction_id", S), ("trans_date", S), ("amount", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S))

# The transaction drops once read: the file columns plus the file's name.
TXN_DROPS = struct(
    ("transaction_id", S), ("trans_date", TS), ("amount", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S), ("drop_file", S))

TERMINAL_SHEET = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_SHEET = ("entry_dt", "passport_num")

TERMINAL_DROPS = struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S),
    ("terminal_address", S), ("drop_file", S))

BLACKLIST_DROPS = struct(("entry_dt", D), ("passport_num", S), ("drop_file", S))

SRC_CLIENTS = struct(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D),
    ("phone", S), ("create_dt", TS), ("update_dt", TS))

SRC_ACCOUNTS = struct(
    ("account", S), ("valid_to", D), ("client", S), ("create_dt", TS), ("update_dt", TS))

SRC_CARDS = struct(("card_num", S), ("account", S), ("create_dt", TS), ("update_dt", TS))


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    layer: str
    columns: tuple[Column, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}


def _table(name: str, layer: str, *columns: tuple) -> Table:
    return Table(name, layer, tuple(Column(*c) for c in columns))


_TXN_COLUMNS = (
    ("trans_id", S, 200), ("trans_date", TS), ("card_num", S, 20),
    ("oper_type", S, 200), ("amt", AMOUNT), ("oper_result", S, 200),
    ("terminal", S, 200))
_BLACKLIST_COLUMNS = (("passport_num", S, 200), ("entry_dt", D))
_TERMINAL_COLUMNS = (
    ("terminal_id", S, 200), ("terminal_type", S, 200),
    ("terminal_city", S, 200), ("terminal_address", S, 200))
_CARD_COLUMNS = (("card_num", S, 20), ("account_num", S, 20))
_ACCOUNT_COLUMNS = (("account_num", S, 20), ("valid_to", D), ("client", S, 10))
_CLIENT_COLUMNS = (
    ("client_id", S, 10), ("last_name", S, 20), ("first_name", S, 20),
    ("patronymic", S, 20), ("date_of_birth", D), ("passport_num", S, 15),
    ("passport_valid_to", D), ("phone", S, 18))
_CREATED = (("create_dt", TS),)
_UPDATED = (("update_dt", TS),)

# The warehouse: six staging tables, two facts, four dimensions, the report,
# the load metadata and four key snapshots.
WAREHOUSE = {t.name: t for t in (
    _table("stg_transactions", "staging", *_TXN_COLUMNS),
    _table("stg_blacklist", "staging", *_BLACKLIST_COLUMNS),
    _table("stg_terminals", "staging", *_TERMINAL_COLUMNS, *_UPDATED),
    _table("stg_cards", "staging", *_CARD_COLUMNS, *_UPDATED),
    _table("stg_accounts", "staging", *_ACCOUNT_COLUMNS, *_UPDATED),
    _table("stg_clients", "staging", *_CLIENT_COLUMNS, *_UPDATED),
    _table("fact_transactions", "fact", *_TXN_COLUMNS),
    _table("fact_passport_blacklist", "fact", *_BLACKLIST_COLUMNS),
    _table("dim_terminals", "dimension", *_TERMINAL_COLUMNS, *_CREATED, *_UPDATED),
    _table("dim_cards", "dimension", *_CARD_COLUMNS, *_CREATED, *_UPDATED),
    _table("dim_accounts", "dimension", *_ACCOUNT_COLUMNS, *_CREATED, *_UPDATED),
    _table("dim_clients", "dimension", *_CLIENT_COLUMNS, *_CREATED, *_UPDATED),
    _table("rep_fraud", "report",
           ("event_dt", D), ("passport", S, 15), ("fio", S, 200), ("phone", S, 18),
           ("event_type", S, 200), ("report_dt", D)),
    _table("meta_proj", "metadata",
           ("schema_name", S, 30), ("table_name", S, 30), ("max_update_dt", TS)),
    _table("stg_terminals_del", "key snapshot", ("terminal_id", S, 10)),
    _table("stg_cards_del", "key snapshot", ("card_num", S, 20)),
    _table("stg_accounts_del", "key snapshot", ("account_num", S, 20)),
    _table("stg_clients_del", "key snapshot", ("client_id", S, 10)),
)}

# Limits checked on the raw inputs before they reach the warehouse, per input
# column: the limit of the warehouse column that receives it. A source card
# number keeps one padding character, so it may be one longer than its target.
RAW_LIMITS = {
    "txn_drops": {"transaction_id": 200, "card_num": 20, "oper_type": 200,
                  "oper_result": 200, "terminal": 200},
    "terminal_drops": {"terminal_id": 200, "terminal_type": 200,
                       "terminal_city": 200, "terminal_address": 200},
    "blacklist_drops": {"passport_num": 200},
    "src_clients": {"client_id": 10, "last_name": 20, "first_name": 20,
                    "patronymic": 20, "passport_num": 15, "phone": 18},
    "src_accounts": {"account": 20, "client": 10},
    "src_cards": {"card_num": 21, "account": 20},
}

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
