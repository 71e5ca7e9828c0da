"""Previous-row values along each key's ordered sequence, safe under key skew.

``lag`` over ``Window.partitionBy(key)`` sends all rows of one key to one task.
One card here (a fleet card used everywhere) may hold a large share of all
transactions, so a plain window would put that share on a single executor.

:func:`with_lags` therefore cuts every key with more than ``split_rows`` rows
into parts of about that size, by rank in the key's own order. It computes the lags
inside ``(key, part)`` windows and repairs the first ``depth`` rows of each part, whose
predecessors live in earlier parts. The repair uses only the first and last ``depth`` rows
of each part: in that compact sequence a part's head rows are preceded by exactly their
true predecessors, because the rows before a part's head are the tails of the parts before
it. Keys below the threshold are one part, with no extra work beyond one count per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key a single window task should sort at most.
DEFAULT_SPLIT_ROWS = 4_000_000
# Rows of a busy key that are looked at to find where each of its parts ends.
SAMPLED = 50
# Groups of keys that are counted first, to find where a heavy one may be.
KEY_GROUPS = 4096
# Heavy keys, and the repaired rows, are broadcast only below this count.
MAX_BROADCAST_ROWS = 1_000_000

_BUCKET = "_seq_bucket"
_POS = "_seq_pos"
_SIZE = "_seq_size"
_HEAVY = "_seq_heavy"


@dataclass(frozen=True)
class Lag:
    """``name`` = value of ``source`` ``offset`` rows earlier on the same key."""
    name: str
    source: str
    offset: int = 1


def _null_safe_on(keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(prefix + k))
        cond = term if cond is None else cond & term
    return cond


@dataclass(frozen=True)
class HeavyKeys:
    """Keys with more rows than one task should sort, and where to cut them.

    ``table`` has the key columns and ``_cuts``, the places in the key's order where a new
    part begins. It is collected to the driver, which is safe: at most ``rows / split_rows``
    keys can exceed ``split_rows``, and they have about as many parts.
    """
    table: DataFrame
    keys: int
    buckets: int


def _place(time_col: str, tie: str) -> Column:
    """A row's place in its key's order, NULLs last, as a value that can be compared."""
    return F.struct(F.col(time_col).isNull().alias("untimed"), F.col(time_col).alias("time"),
                    F.col(tie).isNull().alias("unnamed"), F.col(tie).alias("tie"))


def heavy_keys(df: DataFrame, keys: str | list[str], time_col: str, tie: str,
               split_rows: int = DEFAULT_SPLIT_ROWS) -> HeavyKeys:
    """Find the keys with more than ``split_rows`` rows, and where to cut them.

    Keys are counted in a fixed number of groups first. Only the keys of groups with that many rows
    are then counted one by one, so neither memory nor shuffle grows with the number of keys.

    The cuts come from an even sample of the key's rows, in the order of ``time_col`` and
    ``tie``, so a burst within one second and rows without a time are split as well. They may be
    found in a superset of the rows later windowed (such as the raw lines before validation):
    any cut is right, and only the sizes of the parts depend on it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    group, many = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)), F.col("_n") > split_rows
    full = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).where(many).collect()
    counts = df.where(group.isin([r["_group"] for r in full])).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n")).where(many)
    rows = counts.collect() if full else []
    found = df.sparkSession.createDataFrame(rows, counts.schema)
    if rows:
        sampled = df.select(*keys, _place(time_col, tie).alias("_place")).where(
            F.pmod(F.xxhash64("_place"), F.lit(max(split_rows // SAMPLED, 1))) == 0)
        found = found.select(*[F.col(k).alias("_h" + k) for k in keys], "_n")
        cuts = (sampled.join(F.broadcast(found), _null_safe_on(keys, "_h")).groupBy(*keys, "_n")
                .agg(F.array_sort(F.collect_list("_place")).alias("_all"))
                .select(*keys, F.expr(f"""filter(_all, (p, i) -> i > 0 and
                    i * ceil(_n / {split_rows}) div size(_all) >
                    (i - 1) * ceil(_n / {split_rows}) div size(_all))""").alias("_cuts")))
        rows = cuts.collect()
        found = df.sparkSession.createDataFrame(rows, cuts.schema)
    return HeavyKeys(found, len(rows), sum(len(r["_cuts"]) + 1 for r in rows))


def with_lags(df: DataFrame, keys: str | list[str], time_col: str, tiebreak: list[str],
              lags: list[Lag], split_rows: int = DEFAULT_SPLIT_ROWS,
              heavy: HeavyKeys | None = None) -> DataFrame:
    """Add the ``lags`` columns to ``df``.

    Rows sharing the ``keys`` values form one sequence, ordered by
    ``time_col``, then by the ``tiebreak`` columns, NULLs last in each. NULL key
    values form a sequence of their own. ``heavy`` may carry a profile
    computed once for several calls; by default it is computed from ``df``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    depth = max(lag.offset for lag in lags)
    sources = sorted({lag.source for lag in lags})

    profile = heavy or heavy_keys(df, keys, time_col, tiebreak[0], split_rows)
    heavy_keys_found, buckets = profile.keys, profile.buckets
    if heavy_keys_found == 0:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns({lag.name: F.lag(lag.source, lag.offset).over(w) for lag in lags})

    heavy = profile.table.select(*[F.col(k).alias("_h" + k) for k in keys], "_cuts")
    joined_heavy = F.broadcast(heavy) if heavy_keys_found <= MAX_BROADCAST_ROWS else heavy
    place = _place(time_col, tiebreak[0])
    part = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_place")))
    tagged = (df.withColumn("_place", place).join(joined_heavy, _null_safe_on(keys, "_h"), "left")
              .withColumn(_HEAVY, F.col("_cuts").isNotNull())
              .withColumn(_BUCKET, F.when(F.col(_HEAVY), part).otherwise(0).cast("long"))
              .drop(*["_h" + k for k in keys], "_cuts", "_place"))

    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    whole = Window.partitionBy(*keys, _BUCKET)
    main = tagged.withColumns({
        _POS: F.row_number().over(w),
        **{lag.name: F.lag(lag.source, lag.offset).over(w) for lag in lags}})

    # The first and last `depth` rows of every bucket of a heavy key. Only the rows of
    # heavy keys pass a second window.
    compact = tagged.where(_HEAVY).withColumns({
        _POS: F.row_number().over(w), _SIZE: F.count(F.lit(1)).over(whole)}).where(
        (F.col(_POS) <= depth) | (F.col(_POS) > F.col(_SIZE) - depth))
    cw = Window.partitionBy(*keys).orderBy(_BUCKET, _POS)
    fixes = (compact.select(*keys, _BUCKET, _POS, *sources)
             .withColumns({f"_fix_{lag.name}": F.lag(lag.source, lag.offset).over(cw)
                           for lag in lags})
             .where(F.col(_POS) <= depth)
             .select(*[F.col(k).alias("_f" + k) for k in keys], F.col(_BUCKET).alias("_fbucket"),
                     F.col(_POS).alias("_fpos"), F.lit(True).alias("_fixed"),
                     *[f"_fix_{lag.name}" for lag in lags]))
    # At most `depth` fixes per bucket; the bucket count is known here, so
    # the fixes are broadcast only when that bound is small.
    if depth * buckets <= MAX_BROADCAST_ROWS:
        fixes = F.broadcast(fixes)
    result = main.join(
        fixes,
        _null_safe_on(keys, "_f") & (F.col(_BUCKET) == F.col("_fbucket"))
        & (F.col(_POS) == F.col("_fpos")), "left")
    result = result.withColumns({
        lag.name: F.when(F.col("_fixed"), F.col(f"_fix_{lag.name}")).otherwise(F.col(lag.name))
        for lag in lags})
    return result.drop(_BUCKET, _POS, _HEAVY, *["_f" + k for k in keys],
                       "_fbucket", "_fpos", "_fixed",
                       *[f"_fix_{lag.name}" for lag in lags])
