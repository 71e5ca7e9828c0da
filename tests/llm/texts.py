"""Small invented documents, odd ones included, shared by the text operators' tests."""

from __future__ import annotations

import random

SYLLABLES = ("ba", "ko", "ri", "ten", "mul", "sa", "ve", "on", "dra", "pi", "lo", "gu")


def prose(seed: int, words: int, line: int = 12) -> str:
    """Made-up words in lines of ``line`` words, the same for a seed."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) for i in range(0, words, line))


ODD = [None, "", " \n\t ", "word", "two  words", "été, où? Là", "\x1c a\x85b", "x" * 70_000,
       "a b c " * 3000, "same line\nsame line\n\nsame line", "日本語 テキスト", "!!! ### $$$"]


def documents(spark, texts, **columns):
    """A table like ``documents``, with one row for each text."""
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long").withColumns(columns)
