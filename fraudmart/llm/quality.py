"""Quality rules: documents whose statistics lie far outside their language and source.

Plain rules reject very short and very repetitive texts. Beyond them, each
document is a point of transformed statistics. Per language and source, the
minimum covariance determinant gives a centre and a covariance that outliers do
not distort; a document too far from the centre, by Mahalanobis distance, is
rejected. Where a source has few documents, its language or the whole table gives them.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudmart.llm.words import BLANKS, Block, blocks, byte_table, lines, mix, span_hashes, spans
from fraudmart.llm.work import settled, with_batch_columns

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_digits", "n_marks")

# The transformed statistics, with the smallest spread each is taken to have. Without
# it, a share that is zero in nearly every document would reject the first exception.
FEATURES = {
    "log_words": 0.5, "log_word_length": 0.05, "symbol_share": 0.02, "dup_line_share": 0.1,
    "repeat_share": 0.1, "upper_share": 0.025, "digit_share": 0.07, "mark_share": 0.025,
}

_SYMBOLS = byte_table(b"#*$%&|<>")
_UPPER = byte_table(bytes(range(65, 91)))
_DIGITS = byte_table(b"0123456789")
_MARKS = byte_table(b"!\"'(),-./:;=?@[]_{}~+\\^`")
_FIRST_BYTES = ~byte_table(bytes(range(0x80, 0xC0)))


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash that another entry of the same row shares."""
    _, where, counts = np.unique(mix(hashes + rows.astype(np.uint64)),
                                 return_inverse=True, return_counts=True)
    return counts[where] > 1


def _statistics(block: Block) -> list[np.ndarray]:
    starts, ends = spans(block, BLANKS)
    rows = block.row_of(starts)
    hashes = span_hashes(block.data, starts, ends)
    first_bytes = _FIRST_BYTES[block.data]

    # Three-word windows, and the words that a repeated window covers.
    covered = np.zeros(len(starts), bool)
    if len(starts) > 2:
        whole = rows[2:] == rows[:-2]
        windows = mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        again = np.zeros(len(windows), bool)
        again[whole] = _repeats(rows[2:][whole], windows[whole])
        for shift in range(3):
            covered[shift:len(covered) - 2 + shift] |= again

    line_starts, line_ends = lines(block)
    wordy = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    line_rows = block.row_of(line_starts)
    distinct = np.unique(mix(span_hashes(block.data, line_starts, line_ends)
                             + line_rows.astype(np.uint64)), return_index=True)[1]

    def tally(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=block.rows)

    return [tally(rows), block.per_row(first_bytes & ~BLANKS[block.data]),
            block.per_row(_SYMBOLS[block.data]), tally(line_rows) - tally(line_rows[distinct]),
            tally(rows[covered]), block.per_row(_UPPER[block.data]),
            block.per_row(_DIGITS[block.data]), block.per_row(_MARKS[block.data])]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the counts in ``COUNTS``, over the whole of each text.

    Words are runs without ASCII blanks. A repeated line has a word and equals an
    earlier line; repeated words lie in a three-word window that the text holds
    twice or more. A null text has no words. An input column named like a count
    is replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [_statistics(b) for b in blocks(batch.column(text))]
        return [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.int64())
                for i in range(len(COUNTS))]

    return with_batch_columns(
        docs, T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]), compute)


def fails_rules(least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """True for texts with too few words or too large a share of repeated ones."""
    return ((F.col("n_words") < least_words)
            | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))


def _features() -> list[Column]:
    """Logarithms of sizes and square roots of shares, so that each is nearly symmetric."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    root = lambda count, of: F.sqrt(F.least(F.col(count) / of, F.lit(1.0)))
    return [F.log(words.cast("double")), F.log(chars / words), root("n_symbols", chars),
            root("n_dup_lines", words), root("n_repeat_words", words), root("n_upper", chars),
            root("n_digits", chars), root("n_marks", chars)]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``; ``inverse`` is row-major."""
    p = range(len(FEATURES))
    gap = [F.col("x")[i] - F.col("centre")[i] for i in p]
    return sum((F.col("inverse")[i * len(p) + j] * gap[i] * gap[j] * (1 if i == j else 2)
                for i in p for j in p if i <= j), F.lit(0.0))


def _moments(points: DataFrame, groups: list[str]) -> DataFrame:
    p = range(len(FEATURES))
    return points.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(F.col("x")[i]) for i in p]).alias("sums"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j])
                  for i, j in combinations_with_replacement(p, 2)]).alias("products"))


def _fit(moments: DataFrame, scale: float, name: str) -> DataFrame:
    """Centre and inverse covariance of each group from its sums and products."""
    floor = np.diag(np.square(list(FEATURES.values())))

    def fit(frames):
        for frame in frames:
            centres, inverses = [], []
            for n, sums, products in zip(frame["n"], frame["sums"], frame["products"]):
                centre = np.asarray(sums) / n
                cov = np.zeros_like(floor)
                cov[np.triu_indices(len(floor))] = np.asarray(products) / n
                cov = np.triu(cov) + np.triu(cov, 1).T - np.outer(centre, centre)
                centres.append(centre)
                inverses.append(np.linalg.inv(np.maximum(scale, 1) * cov + floor).ravel())
            yield pd.DataFrame({"peer": frame["peer"], "centre": centres, "inverse": inverses})

    return settled(moments.mapInPandas(
        fit, "peer string, centre array<double>, inverse array<double>"), name)


def fit_peers(points: DataFrame, core: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of each ``peer`` group.

    ``points`` has ``peer`` and ``x``. Every step keeps the ``core`` share of a
    group's points nearest to its present centre and fits again; a step never
    raises the determinant. All points take part, as sums per group. The search
    starts from the core of the distances to the groupwise medians.
    """
    p = range(len(FEATURES))
    spread = F.array(*[F.lit(1 / s ** 2 if i == j else 0.0)
                       for i, s in enumerate(FEATURES.values()) for j in p])
    model = settled(points.groupBy("peer").agg(
        F.array(*[F.percentile_approx(F.col("x")[i], 0.5, F.lit(1000)) for i in p])
        .alias("centre")).withColumn("inverse", spread), "peer-medians")
    # A normal distribution's core has a smaller covariance than the whole; 1.3 makes
    # up for it at the share of three quarters and eight statistics.
    for _ in range(steps):
        far = points.join(model, "peer").select("peer", "x", _distance().alias("d"))
        cut = settled(far.groupBy("peer").agg(
            F.percentile_approx("d", core, F.lit(1000)).alias("cut")), "peer-cuts")
        near = far.join(cut, "peer").where(F.col("d") <= F.col("cut"))
        model = _fit(_moments(near, ["peer"]), 1.3, "peer-models")
    return model


def farthest(ordinary: float) -> float:
    """The squared distance within which this share of normally distributed points lies.

    It is the chi-square quantile for the number of statistics, by Wilson and Hilferty's formula.
    """
    part = 2 / (9 * len(FEATURES))
    return len(FEATURES) * (1 - part + NormalDist().inv_cdf(ordinary) * part ** 0.5) ** 3


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          least_peers: int = 200, ordinary: float = 0.999) -> DataFrame:
    """``docs`` plus their statistics, ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false for a document that fails the plain rules or whose squared
    Mahalanobis distance exceeds that of the share ``ordinary`` of normally
    distributed points. Documents of a language and source
    with fewer than ``least_peers`` documents are compared with their whole language,
    and where even that has fewer, with all documents. A table with fewer than five
    documents for each statistic allows no estimate: ``distance`` is null there, and
    the plain rules decide. A null language or source is a value like any other.
    Equal rows get equal verdicts, and an empty table gives an empty result.
    """
    named = docs.withColumn("peer", F.concat(F.lit("source "), F.to_json(F.struct(
        F.col(lang).alias("l"), F.col(source).alias("s")))))
    stats = (with_statistics(named, text).withColumn("base_failed", fails_rules())
             .withColumn("x", F.array(*_features())))
    points = settled(stats.where(~F.col("base_failed")).select(
        "peer", F.concat(F.lit("language "), F.to_json(F.struct(F.col(lang).alias("l"))))
        .alias("wide"), "x"), "text-statistics")
    sizes = points.groupBy("peer", "wide").count()
    totals = sizes.groupBy("wide").agg(F.sum("count").alias("total"))
    peers = settled(sizes.join(totals, "wide").select(
        "peer", F.when(F.col("count") >= least_peers, F.col("peer"))
        .when(F.col("total") >= least_peers, F.col("wide"))
        .otherwise(F.lit("all")).alias("judged_as")), "peer-groups")
    used = settled(peers.select(F.col("judged_as").alias("peer")).distinct(), "peers-used")
    judged = settled(points.select(F.explode(F.array("peer", "wide", F.lit("all"))).alias("peer"), "x")
                     .join(used, "peer", "left_semi"), "peer-points")
    # One row for each group, written out so that the points stay where they are.
    enough = settled(judged.groupBy("peer").count().where(F.col("count") >= 5 * len(FEATURES)),
                     "peer-sizes")
    model = fit_peers(judged.join(enough.select("peer"), "peer", "left_semi"))
    known = settled(peers.join(model.withColumnRenamed("peer", "judged_as"), "judged_as")
                    .select("peer", "centre", "inverse"), "peer-lookup")
    return (stats.join(known, "peer", "left").withColumn("distance", _distance())
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("distance", F.lit(0.0)) <= farthest(ordinary)))
            .drop("peer", "x", "centre", "inverse"))
