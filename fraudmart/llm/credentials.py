"""Credentials in texts, told from examples by who else owns them.

A candidate value that many owners share is a copied example or a test key. One
that a single owner has may be live. So candidates are counted over the whole
corpus, by distinct repositories and owners, before the verdict on each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.work import settled

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Long mixed strings without a telling context: secrets only if one owner alone has them.
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])")

KINDS = ("assign", "access", "hex", "mixed")
_SPAN = "struct<start int, kind int, end int, value string>"


def find(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and secret value of each candidate, in order; offsets count code points.

    Matches of a kind don't overlap, and too short ones are dropped after matching. ``mixed``
    candidates have lower and upper case and digits, and lie outside all others.
    """
    spans = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    spans.sort()
    starts, reach = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max, initial=0))
    for m in _MIXED.finditer(text):
        value = m[0]
        if any(map(str.isdigit, value)) and value.lower() != value != value.upper() and \
                reach[bisect_left(starts, m.end())] <= m.start():
            spans.append((m.start(), 3, m.end(), value))
    return sorted(spans)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, key: str = "doc_id", repository: str = "doc_id",
                 owner: str = "source", text: str = "text", most_owners: int = 2,
                 most_repositories: int = 10) -> DataFrame:
    """One row per document: ``key`` and its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count candidates with a telling form, and
    ``base_sha256`` digests their places. ``spans`` lists them with the ``mixed`` ones that only
    one owner has. ``live_spans`` are those whose value at most ``most_owners`` owners and
    ``most_repositories`` repositories hold, and ``copied_spans`` the rest, found in many places. A
    ``mixed`` value in more repositories is no secret, even under one owner. ``found`` has each span with its value and the
    number of owners and repositories that hold it.

    A null text has no secrets; a null owner or repository counts as one of its own. Equal rows
    each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()),
                                   ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            names = ("start", "kind", "end", "value")
            found = [[dict(zip(names, s)) for s in find(t.as_py() or "")] for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, kind)], ["key", "repository", "owner", "spans"])

    name = docs.schema[key].dataType.simpleString()
    rows = settled(docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("r"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("o"), F.col(text)).mapInArrow(
        run, f"key {name}, repository string, owner string, spans array<{_SPAN}>")
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    each = rows.select("row", "repository", "owner", F.explode("spans").alias("span"))
    held = each.select(F.sha2("span.value", 256).alias("hash"), "owner", "repository").distinct()
    # Owners first, so that a value found everywhere is counted in many tasks.
    held = settled(held.groupBy("hash", "owner").agg(F.count("*").alias("n")).groupBy("hash").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories")), "secret-owners")
    known = each.withColumn("hash", F.sha2("span.value", 256)).join(held, "hash").where(
        (F.col("span.kind") < 3)
        | (F.col("owners") == 1) & (F.col("repositories") <= most_repositories))
    spans = known.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", "span.value", "owners", "repositories")))
        .alias("found"))

    found = F.coalesce("found", F.expr(
        "cast(array() as array<struct<start int, kind int, end int, value string, owners long, "
        "repositories long>>)"))
    only = lambda test: F.filter("found", test)
    live = lambda s: (s["owners"] <= most_owners) & (s["repositories"] <= most_repositories)
    return rows.select("row", "key").join(spans, "row", "left").withColumn("found", found).select(
        F.col("key").alias(key),
        *[F.expr(f"cast(size(filter(found, s -> s.kind = {k})) as long)").alias(f"n_{KINDS[k]}")
          for k in range(3)],
        F.sha2(_joined(only(lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        _joined(only(live)).alias("live_spans"),
        _joined(only(lambda s: ~live(s))).alias("copied_spans"), "found")
