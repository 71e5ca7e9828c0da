"""Mixing sources to target weights by balanced sampling.

Each source gets a share of the mix, in whole copies of its documents plus a fraction. The
fraction is drawn by the cube method: inclusion probabilities move along directions that keep the
totals of words and of documents, until nearly all documents are in or out. The largest
documents are settled first. What is left over when the last of them are rounded goes to the
smaller ones, so the words that are missing in the end are those of a very small document.
"""

from __future__ import annotations

import random
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = 4096  # documents that are balanced together
MOST_BROADCAST = 100_000  # sources that a table to be broadcast may have
_SURE = 1e-9


def word_count(text: str = "text") -> Column:
    """The number of runs without ASCII blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Each source's words in the mix, which has as many words as all sources together.

    Shares follow the weights. A source gives at most ``most`` times its size; what it
    can't give goes to the others by weight, until none is above its limit.
    """
    given = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        for i in full or open_:
            given[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def _flown(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """The chances after the flight and the landing: each is 0 or 1.

    Three open documents move at a time, in the direction that changes neither their number nor
    their words. The last two are rounded so that words stay nearest.
    """
    chances = list(chances)
    waiting = [i for i, c in enumerate(chances) if _SURE < c < 1 - _SURE][::-1]
    active: list[int] = []
    while len(active) + len(waiting) >= 3:
        while len(active) < 3:
            active.append(waiting.pop())
        a, b, c = (sizes[i] for i in active)
        way = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[i] if w > 0 else chances[i]) / abs(w) for i, w in zip(active, way) if w)
        down = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w) for i, w in zip(active, way) if w)
        step = up if draw.random() * (up + down) < down else -down
        for i, w in zip(active, way):
            chances[i] += step * w
        for i in active:
            if not _SURE < chances[i] < 1 - _SURE:
                chances[i] = float(round(chances[i]))
        active = [i for i in active if 0 < chances[i] < 1]
    rest = active + waiting
    due = sum(chances[i] * sizes[i] for i in rest)
    options = [[k >> j & 1 for j in range(len(rest))] for k in range(1 << len(rest))]
    best = min(options, key=lambda o: abs(sum(x * sizes[i] for x, i in zip(o, rest)) - due))
    for x, i in zip(best, rest):
        chances[i] = float(x)
    return [float(round(c)) for c in chances]


def balance(chances: list[float], sizes: list[int], seed: int) -> list[float]:
    """0 or 1 for each document, so that words and documents stay near their expected totals.

    Documents of like size are settled together, the largest first. The difference that they
    leave changes the chances of the next smaller ones.
    """
    draw, result, due = random.Random(seed), [float(round(c)) for c in chances], 0.0
    open_ = sorted((i for i, c in enumerate(chances) if _SURE < c < 1 - _SURE), key=lambda i: -sizes[i])
    for _, layer in groupby(open_, key=lambda i: sizes[i].bit_length()):
        layer = list(layer)
        size, chance = [sizes[i] for i in layer], [chances[i] for i in layer]
        room = sum(s * (1 - c if due > 0 else c) for s, c in zip(size, chance))
        part = min(abs(due) / room, 1.0) if room else 0.0
        moved = [c + part * (1 - c) if due > 0 else c - part * c for c in chance]
        taken = _flown(moved, size, draw)
        due += sum(s * (c - t) for s, c, t in zip(size, chance, taken))
        for i, t in zip(layer, taken):
            result[i] = t
    return result


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
        key: str = "doc_id", source: str = "source", text: str | None = "text",
        size: str | None = None) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sources in the order of their code points, null last, have the ``weights``, repeating.
    ``copies`` says how often the mix takes a document, ``most`` times at most, and ``taken`` is
    that times its words. ``size`` names a column of word counts to use instead of the text.

    The draw depends only on the documents, so a rerun takes the same ones. A document without
    words has size 0 and may be taken or not. Repeated rows are documents of their own, and an empty
    table gives an empty result. The driver sees one row for each source, as it does for any list of
    weights. All columns pass through the draw, so leave out long texts and join them later. Input
    columns named like an added one are replaced.
    """
    if size is None:
        docs = docs.withColumn("size", word_count(text))
    elif size != "size":
        docs = docs.withColumn("size", F.col(size))
    sources = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = targets([r["size"] for r in sources],
                   [weights[i % len(weights)] for i in range(len(sources))], most)
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], g, min(most, g / r["size"]) if r["size"] else 0.0,
          -(-r["rows"] // GROUP)) for i, (r, g) in enumerate(zip(sources, goal))],
        "_source int, _name string, source_size long, target double, _ratio double, _groups long")
    plan = F.broadcast(plan) if len(sources) <= MOST_BROADCAST else plan

    dealt = (docs.join(plan, docs[source].eqNullSafe(plan["_name"])).drop("_name")
             .withColumn("_order", F.xxhash64(key, "size"))
             .withColumn("_group", F.pmod("_order", "_groups")).withColumn("copies", F.lit(0)))

    def draw(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_order", ignore_index=True)
        whole, chance = divmod(float(frame["_ratio"].iloc[0]), 1)
        taken = balance([chance] * len(frame), frame["size"].tolist(), int(frame["_group"].iloc[0]))
        return frame.assign(copies=[int(whole + t) for t in taken])

    return (dealt.groupBy("_source", "_group").applyInPandas(draw, dealt.schema)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_source", "_ratio", "_groups", "_order", "_group"))
