"""Cheapest conversation repairs against a search through all edits."""

from __future__ import annotations

import random
import re
import time
from functools import lru_cache

from fraudmart.llm.dialogues import Turn, cheapest_repair, faults, repair_conversations, repaired

ROLES = ["system", "user", "assistant", "user", "assistant", "tool", ""]
TEXTS = ["Made up.", "Invented?", "cut off", " ", "", "Yes!  ", "no\n"]


def plain_repair(turns: list[Turn], found: list[str | None]) -> tuple[int, str]:
    """The least (cost, edits) of all edit sequences; costs grow with every insertion, so few matter."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def least(at: int, last: str, room: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def add(price, edit, way):
            ways.append((price + way[0], edit + way[1]))

        if room:
            add(5, "I", least(at, follows[last], room - 1))
        if at < len(turns):
            add(2, "D", least(at + 1, last, room))
            if found[at] not in ("blank", "duplicate"):
                more = 5 if found[at] else 0
                first = turns[at].role[:1]
                if first == follows[last] or first == "s" and last == "":
                    add(more, "K", least(at + 1, first, room))
                add(1 + more, "R", least(at + 1, follows[last], room))
        return min(ways, default=(1 << 30, ""))

    return least(0, "", 3)


def test_repairs_are_the_cheapest():
    draw = random.Random(8)
    for _ in range(1500):
        turns = [Turn(draw.choice(ROLES), draw.choice(TEXTS[:3] if draw.random() < .8 else TEXTS)
                      + (draw.choice(["", " More."]))) for _ in range(draw.randint(0, 9))]
        found = faults(turns)
        cost, edits = cheapest_repair(turns, found)
        assert (cost, edits) == plain_repair(turns, found)
        initials = "".join(t.role[0] for t in repaired(turns, edits))
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_a_very_long_conversation():
    draw = random.Random(1)
    turns = [Turn(draw.choice(ROLES), f"Made-up line {i}" + draw.choice("..?,")) for i in range(20_000)]
    began = time.monotonic()
    cheapest_repair(turns, faults(turns))
    assert time.monotonic() - began < 20


def test_odd_conversations(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
            (2, None, None, None), (2, None, "user", "What"), (None, 1, "user", "A?"),
            (None, 2, "assistant", "B."), (3, 5, "system", "Be kind."), (4, 1, "assistant", "é!")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"
                                  ).selectExpr("*", "1 as cost", "'x' as audit")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
            for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 2, "KKD"), 2: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"),
        3: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in found[1].repaired] == [("user", "Hi."), ("assistant", "Hello.")]
    assert repair_conversations(turns.limit(0)).count() == 0
