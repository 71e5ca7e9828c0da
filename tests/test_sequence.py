"""The skew-safe lags against a brute-force version on invented sequences.

The rows are made up for the test: one key holds most rows, some keys and
times are NULL, and many rows share a time, so every split and repair path
of the operator is exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fraudmart.operators.sequence import Lag, heavy_keys, with_lags

LAGS = [Lag("prev_v", "v", 1), Lag("prev2_v", "v", 2), Lag("prev3_t", "t", 3)]
START = dt.datetime(2024, 3, 1)


def invented_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        t = None if rng.random() < 0.05 else START + dt.timedelta(seconds=rng.randrange(0, 5000, 7))
        rows.append((key, t, f"{i:05d}", rng.randrange(100)))
    return rows


def _back(seq, i, k, column):
    return seq[i - k][column] if i - k >= 0 else None


def brute_force(rows):
    by_key: dict = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    out = []
    for seq in by_key.values():
        seq.sort(key=lambda r: (r[1] is None, r[1] or START, r[2]))
        for i, (key, t, ident, v) in enumerate(seq):
            out.append((key, t, ident, v, _back(seq, i, 1, 3), _back(seq, i, 2, 3),
                        _back(seq, i, 3, 1)))
    return Counter(out)


@pytest.mark.parametrize("seed, split_rows", [(1, 10), (2, 3), (3, 50), (4, 1000)])
def test_split_lags_match_brute_force(spark, seed, split_rows):
    rows = invented_rows(seed)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v int").repartition(4)
    got = with_lags(df, "k", "t", ["id"], LAGS, split_rows=split_rows)
    result = Counter(tuple(r) for r in got.select("k", "t", "id", "v", "prev_v", "prev2_v",
                                                  "prev3_t").collect())
    assert result == brute_force(rows)


def test_profile_can_come_from_a_superset(spark):
    rows = invented_rows(5)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v int")
    profile = heavy_keys(df, "k", "t", "id", split_rows=5)
    kept = df.where("v % 3 <> 0")
    got = with_lags(kept, "k", "t", ["id"], LAGS, split_rows=5, heavy=profile)
    result = Counter(tuple(r) for r in got.select("k", "t", "id", "v", "prev_v", "prev2_v",
                                                  "prev3_t").collect())
    assert result == brute_force([r for r in rows if r[3] % 3 != 0])


def test_bursts_and_rows_without_a_time_are_split(spark):
    # Invented rows: one key has 900 rows in one second, another 900 without a time.
    rows = [(key, t, f"{i:04d}", i) for key, t in (("burst", START), ("late", None)) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v int")
    profile = heavy_keys(df, "k", "t", "id", split_rows=100)
    assert profile.keys == 2 and profile.buckets == 18
    cuts = {r["k"]: [int(c["tie"]) for c in r["_cuts"]] for r in profile.table.collect()}
    for found in cuts.values():
        assert max(b - a for a, b in zip([0, *found], [*found, 900])) < 250
    got = with_lags(df, "k", "t", ["id"], LAGS, split_rows=100, heavy=profile)
    assert Counter(tuple(r) for r in got.select("k", "t", "id", "v", "prev_v", "prev2_v", "prev3_t")
                   .collect()) == brute_force(rows)
