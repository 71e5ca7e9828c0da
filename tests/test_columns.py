"""Amounts, times and drop dates against plain Python versions on invented input."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from fraudmart.functions.columns import drop_date, is_plain_decimal, parse_amount, round_to_second

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
LIMIT = Decimal("9999999999999999.99")


def expected(text: str | None) -> Decimal | None:
    """The amount a text stands for, or None when the row is set aside."""
    if text is None:
        return None
    normalized = text.replace(",", ".")
    if not PLAIN.fullmatch(normalized):
        return None
    value = Decimal(normalized).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) <= LIMIT else None


def invented_texts(n: int = 3000) -> list[str | None]:
    rng = random.Random(11)
    alphabet = "0123456789" * 4 + ",.-+ xн/д"
    texts: list[str | None] = [None, "", "0", "-0,005", "0,005", "1,235", "1.234,5", "12,34,56",
                               "1 234,50", "н/д", "-", "+5", "5.", ".5", "9999999999999999,99",
                               "9999999999999999,995", "00000000000000000001,5"]
    for _ in range(n):
        texts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))))
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))
        fraction = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 4)))
        texts.append(f"{rng.choice(['', '-', '+'])}{digits}{rng.choice([',', '.'])}{fraction}")
    return texts


def test_amounts_match_plain_python(spark):
    texts = invented_texts()
    df = spark.createDataFrame([(t,) for t in texts], "amount string")
    for text, valid in df.select("amount", is_plain_decimal("amount")).collect():
        assert valid == (expected(text) is not None), text
    parsed = (df.where(is_plain_decimal("amount"))
              .select("amount", parse_amount("amount").alias("amt")).collect())
    for text, amt in parsed:
        assert amt == expected(text), text


def test_rounding_and_drop_dates_match_plain_python(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 2, 28, 23, 59, 58)
    times = [start + dt.timedelta(microseconds=rng.randrange(0, 4_000_000)) for _ in range(2000)]
    times += [dt.datetime(2024, 12, 31, 23, 59, 59, 500000), dt.datetime(2024, 3, 1, 0, 0, 0, 499999)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    for t, rounded in df.select("t", round_to_second("t")).collect():
        whole = t.replace(microsecond=0)
        assert rounded == (whole + dt.timedelta(seconds=1) if t.microsecond >= 500000 else whole)
    # Made-up file names: well-formed drops, and names without a valid date.
    names = ["transactions_01032024.txt", "terminals_29022024.xlsx", "passport_blacklist_31122023.xlsx",
             "transactions_30022024.txt", "transactions_1032024.txt", "transactions01032024.txt",
             "x.txt", "", None]
    want = [dt.date(2024, 3, 1), dt.date(2024, 2, 29), dt.date(2023, 12, 31), None, None, None,
            None, None, None]
    files = spark.createDataFrame([(n,) for n in names], "f string")
    assert [r[0] for r in files.select(drop_date("f")).collect()] == want


def test_an_amount_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12,5",), ("12,5\n",)], "amount string")
    assert [r[0] for r in df.select(is_plain_decimal("amount")).collect()] == [True, False]
