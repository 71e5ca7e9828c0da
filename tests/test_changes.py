"""Queries over changing source tables and cleaned inputs, recomputed date by date with DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from fraudmart.plans import changes
from fraudmart.plans.reference_sql import reference_sql
from tests.sql_check import INPUTS

DAYS = [changes.FIRST_DAY + dt.timedelta(days=n) for n in range(30)]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def bank(folder):
    """The inputs as tables named raw_…, and views of them under their own names."""
    con = duckdb.connect()
    for name in (*INPUTS, *changes.CHANGES.values()):
        con.execute(f"CREATE TABLE raw_{name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM raw_{name}")
    return con


def stand_on(con, day: dt.date) -> None:
    """Let the source tables' views show what held on this date."""
    for source, changed in changes.CHANGES.items():
        columns = [r[0] for r in con.execute(f"DESCRIBE raw_{source}").fetchall()]
        key, listed = columns[0], ", ".join(columns)
        con.execute(f"""CREATE OR REPLACE VIEW {source} AS
            SELECT {listed} FROM raw_{source} WHERE {key} NOT IN
                (SELECT {key} FROM raw_{changed} WHERE extract_date <= DATE '{day}')
            UNION ALL
            SELECT {listed} FROM raw_{changed} c WHERE NOT deleted AND extract_date =
                (SELECT max(extract_date) FROM raw_{changed} l
                 WHERE l.{key} = c.{key} AND l.extract_date <= DATE '{day}')""")


@pytest.fixture(scope="module")
def owned(spark, folder):
    return [tuple(r) for r in changes.card_owner_history(spark, folder).collect()]


def test_owners_of_every_date(bank, owned):
    assert len({(r[:8], r[8]) for r in owned}) == len(owned)
    for day in DAYS:
        stand_on(bank, day)
        want = bank.execute(f"""SELECT DISTINCT card_num, account_num, valid_to, client_id, passport,
            passport_valid_to, fio, phone FROM ({reference_sql('owners')})""").fetchall()
        assert Counter(r[:8] for r in owned if r[8] <= day <= r[9]) == Counter(want)


def test_linked_clients(spark, folder, owned):
    root = {r[3]: r[3] for r in owned}

    def top(client):
        while root[client] != client:
            client = root[client]
        return client

    first: dict = {}
    for row in owned:
        for kind in (0, 1, 4, 7):
            if row[kind] and row[kind].strip():
                a, b = sorted((top(row[3]), top(first.setdefault((kind, row[kind]), row[3]))))
                root[b] = a
    rows = changes.linked_clients(spark, folder).collect()
    assert {r.client_id: r.group_id for r in rows} == {client: top(client) for client in root}
    sizes = Counter(map(top, root))
    assert max(sizes.values()) > 1 and all(r.clients == sizes[r.group_id] for r in rows)
    report = changes.nightly_runs_with_changes(spark, folder).where("trim(passport) <> ''").count()
    assert sum({r.group_id: r.hits for r in rows}.values()) == report


def clean(con, name: str, stored: tuple[str, ...]) -> str:
    """A SELECT of the distinct rows of an input without blanks and case."""
    columns = con.execute(f"DESCRIBE raw_{name}").fetchall()
    return f"SELECT DISTINCT " + ", ".join(
        f"upper(regexp_replace({c}, '\\s', '', 'g')) AS {c}" if kind == "VARCHAR" and c not in stored
        else c for c, kind, *_ in columns) + f" FROM raw_{name}"
