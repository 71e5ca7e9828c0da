"""Conversations repaired to well-formed ones by the cheapest edits.

A well-formed conversation may open with a system turn; user and assistant then take turns, and
the assistant has the last word. Each conversation is repaired by a depth-first branch-and-bound
search over its turns. The search keeps an explicit stack and the best repair found so far, and
leaves every branch that can't beat it by a lower bound on the cost of the turns to come. A table
of the best prefix that reached each turn and role cuts off all worse ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
# The role that may follow the last one, by initials; the search starts after no role.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5


class Turn(NamedTuple):
    role: str
    text: str


class Prefix(NamedTuple):
    """The edits so far: the last one, and those before it."""
    cost: int
    length: int
    edit: str
    before: Prefix | None


def faults(turns: list[Turn]) -> list[str | None]:
    """The first fault of each turn, or None."""
    seen, found = set(), []
    for turn in turns:
        text = turn.text.rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen
                     else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def legal(role: str, after: str) -> bool:
    """Whether a turn of this role may follow one with the initial ``after``."""
    return role[:1] == NEXT[after] or (role[:1] == "s" and not after)


def audit(prefix: Prefix | None) -> str:
    edits = []
    while prefix:
        edits.append(prefix.edit)
        prefix = prefix.before
    return "".join(reversed(edits))


def _sooner(a: Prefix | None, b: Prefix | None) -> bool:
    """Whether the edits of ``a`` come before those of ``b`` in the alphabet."""
    order = 0
    while a is not b:
        size_a, size_b = a.length if a else 0, b.length if b else 0
        x = y = ""
        if size_a >= size_b:
            x, a = a.edit, a.before
        if size_b >= size_a:
            y, b = b.edit, b.before
        order = (x > y) - (x < y) or order
    return order < 0


def _steps(turns: list[Turn], found: list[str | None], at: int, last: str,
           insert: int) -> Iterator[tuple[str, int, int, str]]:
    """Each possible edit, with its cost and the turn and role that it leads to."""
    if at < len(turns):
        yield "D", DELETE, at + 1, last
    yield "I", insert, at, NEXT[last]
    if at < len(turns) and found[at] not in ("blank", "duplicate"):
        more = TRUNCATED if found[at] else 0
        if legal(turns[at].role, last):
            yield "K", more, at + 1, turns[at].role[0]
        yield "R", REROLE + more, at + 1, NEXT[last]


def _bounds(turns: list[Turn], found: list[str | None]) -> list[dict[str, int]]:
    """For each turn and last role, a cost that no repair of the remaining turns falls below.

    It is the cheapest repair if an insertion cost no more than a deletion.
    """
    bounds: list[dict[str, int]] = [{} for _ in range(len(turns) + 1)]
    for at in reversed(range(len(turns) + 1)):
        here = bounds[at]
        here.update({last: 0 if at == len(turns) and last in COMPLETE else 1 << 60 for last in NEXT})
        for _ in range(len(NEXT) - 1):  # insertions lead from one role to another at the same turn
            for last in NEXT:
                for _, cost, to, role in _steps(turns, found, at, last, min(INSERT, DELETE)):
                    here[last] = min(here[last], cost + bounds[to][role])
    return bounds


def cheapest_repair(turns: list[Turn], found: list[str | None]) -> tuple[int, str]:
    """The cost and the edits (Delete, Insert, Keep, Rerole) of the cheapest repair.

    Of equally cheap repairs, the one whose initials come first in the alphabet is taken.
    """
    bounds = _bounds(turns, found)
    best: Prefix | None = None
    complete, least = False, 1 << 60
    reached: dict[tuple[int, str], Prefix | None] = {}
    stack: list[tuple[int, str, Prefix | None]] = [(0, "", None)]
    while stack:
        at, last, prefix = stack.pop()
        cost = prefix.cost if prefix else 0
        if cost + bounds[at][last] > least:
            continue
        if (at, last) in reached:
            other = reached[at, last]
            known = other.cost if other else 0
            if known < cost or known == cost and not _sooner(prefix, other):
                continue
        reached[at, last] = prefix
        if at == len(turns) and last in COMPLETE and (
                cost < least or not complete or _sooner(prefix, best)):
            best, least, complete = prefix, cost, True
        ways = [(cost + price + bounds[to][role], edit, price, to, role)
                for edit, price, to, role in _steps(turns, found, at, last, INSERT)]
        for _, edit, price, to, role in sorted(ways, reverse=True):  # the last one is tried first
            stack.append((to, role, Prefix(cost + price, prefix.length + 1 if prefix else 1,
                                           edit, prefix)))
    return least, audit(best)


def repaired(turns: list[Turn], edits: str) -> list[Turn]:
    """The turns after these edits."""
    result, last, rest = [], "", iter(turns)
    for edit in edits:
        turn = Turn("", "") if edit == "I" else next(rest)
        if edit != "D":
            turn = turn if edit == "K" else Turn(ROLES[NEXT[last]], turn.text)
            last = turn.role[0]
            result.append(turn)
    return result


def _report(numbers: list[int | None], turns: list[Turn]) -> dict:
    found = faults(turns)
    cost, edits = cheapest_repair(turns, found)
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: found.count(fault) for fault in FAULTS},
            "illegal": sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au")
                           for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": edits,
            "repaired": [turn._asdict() for turn in repaired(turns, edits)]}


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    - ``gaps`` counts the missing turn numbers, and ``blank``, ``duplicate`` and ``truncated`` the
      turns by their first fault: no text, role and text as in an earlier turn, or no closing
      ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles can't follow each other.
    - ``cost`` and ``audit`` describe the repair. A turn can be kept (free), deleted (2), or given
      the role of user or assistant (1); an empty turn can be inserted (5). Blank and duplicate turns
      must go, and a truncated one that stays costs 5 more.
    - ``repaired`` has the ``role`` and ``text`` of each turn after the repair.

    Turns are taken by number, null ones first, and equal numbers by role and text. A null role or
    text counts as an empty one, and a null key is a conversation of its own. Other columns are
    ignored, and an empty table gives an empty result. Texts may be of any length. A conversation is
    one search: its turns pass through one task, sorted on disk if need be, and the search keeps a
    few entries per turn.
    """
    chosen = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                          F.coalesce(F.col(role), F.lit("")).alias("role"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
    turn_type = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in Turn._fields]))
    schema = T.StructType([
        T.StructField(key, chosen.schema["key"].dataType),
        *[T.StructField(n, T.LongType()) for n in ("gaps", *FAULTS, "illegal", "cost")],
        T.StructField("audit", T.StringType()), T.StructField("repaired", turn_type)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        done = []
        for name, group in groupby(rows, key=lambda row: row[0]):
            numbers, said = [], []
            for _, number, *turn_ in group:
                numbers.append(number)
                said.append(Turn(*turn_))
            done.append({key: name, **_report(numbers, said)})
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        yield pa.RecordBatch.from_pylist(done, arrow)

    return (chosen.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
            .mapInArrow(run, schema))
