"""Compare a DataFrame with DuckDB running reference SQL over the same inputs."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

INPUTS = ("txn_drops", "terminal_drops", "blacklist_drops", "src_clients", "src_accounts",
          "src_cards")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, folder: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    columns, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(want.values())
