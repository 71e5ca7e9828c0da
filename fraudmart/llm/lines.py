"""Repeated passages removed from texts, found as windows over neighbouring lines.

Every two neighbouring lines form a window, so a repeated passage is found whole, wherever it
begins and whatever stands around it. A window that another place holds too is known by the
SHA-256 digest of its text. Its first place keeps all its lines, even those that a second window
there repeats from elsewhere, so no passage is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.work import settled


def _windows(docs: DataFrame, long_line: int) -> DataFrame:
    """One row per window: its document, first and last line, and digest.

    A window reaches from a line with words to the next such line, blank lines between them
    included. A line of at least ``long_line`` words is also a window of its own: it is a whole
    paragraph.
    """
    # Exploding one-element arrays keeps the optimizer from computing them once per line.
    split = docs.select("key", "print", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    wordy = split.select("*", F.explode(F.array(F.expr(r"""
        filter(sequence(0, size(lines) - 1), i -> lines[i] rlike '[^\\x20\\x09-\\x0D]')
        """))).alias("wordy"))
    spans = wordy.select("key", "print", "lines", F.explode(F.array(F.expr(r"""
        concat(
            filter(transform(wordy, (e, i) -> struct(e as first, get(wordy, i + 1) as last)),
                   s -> s.last is not null),
            transform(filter(wordy, e -> octet_length(lines[e]) >= 2 * {n} - 1
                                 and regexp_count(lines[e], '[^\\x20\\x09-\\x0D]+') >= {n}),
                      e -> struct(e as first, e as last)))
        """.format(n=long_line)))).alias("spans"))
    return spans.select("key", "print", F.explode(F.expr("""
        transform(spans, s -> struct(s as span, unhex(sha2(cast(array_join(
            slice(lines, s.first + 1, s.last - s.first + 1), '\n') as binary), 256)) as digest))
        """)).alias("window")).select("key", "print", "window.*")


def _merged(spans: str) -> Column:
    """Sorted spans with those that overlap or touch made one."""
    return F.expr(f"""
        zip_with(
            filter({spans}, (s, i) -> i = 0 or s.first > {spans}[greatest(i - 1, 0)].last + 1),
            filter({spans}, (s, i) -> coalesce(get({spans}, i + 1).first > s.last + 1, true)),
            (a, b) -> struct(a.first as first, b.last as last))""")


def _numbers(spans: Column) -> Column:
    """The numbers of all lines in these spans."""
    return F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))


def _without(spans: Column) -> Column:
    """The text without the lines in these spans."""
    return F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        spans, lambda s: (i >= s["first"]) & (i <= s["last"]))), "\n")


def drop_repeated_chunks(docs: DataFrame, long_line: int = 50, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``key``, the cleaned ``text``, ``n_dropped_lines`` and ``dropped`` for each document.

    A passage of two or more lines with words, or of one line with at least ``long_line`` words,
    stays at its first place in the order of keys and lines and goes everywhere else, but for lines
    that are part of another passage's first place. ``dropped`` has the first and last line number of
    each removed stretch.

    A null text stays null. Rows that are equal in key and text count as one document and are
    cleaned alike. A null key sorts first. Texts may be of any length, and an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"),
                       F.col(text).alias("text"))
    windows = settled(_windows(rows.where("text is not null"), long_line), "line-windows")
    first = settled(windows.groupBy("digest").agg(
        F.min(F.struct("key", "print", "span")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "first-windows")
    # The large joins are planned alike at every size, so that their cost can be foreseen.
    is_first = F.struct("key", "print", "span").eqNullSafe(F.col("kept"))
    gone = settled(windows.join(first.hint("merge"), "digest").groupBy("key", "print").agg(
        _numbers(F.collect_set(F.when(~is_first, F.col("span")))).alias("again"),
        _numbers(F.collect_set(F.when(is_first, F.col("span")))).alias("stay"))
        .withColumn("spans", F.transform(F.array_sort(F.array_except("again", "stay")),
                                         lambda n: F.struct(n.alias("first"), n.alias("last"))))
        .where(F.size("spans") > 0).select("key", "print", _merged("spans").alias("dropped")),
        "dropped-passages")
    matched = rows.alias("r").join(gone.hint("merge").alias("g"), F.expr("r.key <=> g.key and r.print = g.print"),
                                   "left").select("r.key", "r.text", "g.dropped")
    return matched.select(
        F.col("key").alias(key),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("dropped")))
        .alias("text"),
        F.coalesce(F.expr("aggregate(dropped, 0L, (n, s) -> n + s.last - s.first + 1)"), F.lit(0))
        .cast("long").alias("n_dropped_lines"), "dropped")
