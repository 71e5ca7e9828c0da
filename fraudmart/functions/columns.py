"""Column expressions shared by the loads and the fraud rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A drop is named ``<kind>_DDMMYYYY.<ext>``, e.g. ``transactions_01032024.txt``.
DROP_NAME = r"^(.*)_([0-9]{8})\.[^.]*$"

# A plain decimal number once every comma has become a point: optional sign,
# digits, then optionally a point and more digits. Blanks anywhere fail, and so
# does a line break at the end.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The type of the amount column.
AMOUNT_TYPE = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_kind(drop_file: str | Column) -> Column:
    """The kind of a drop: the file name's prefix before the date."""
    return F.regexp_extract(col(drop_file), DROP_NAME, 1)


def drop_date(drop_file: str | Column) -> Column:
    """The business date written as ``DDMMYYYY`` in a drop's file name.

    The eight characters before the extension are parsed with plain string
    functions (a regular expression per row costs several times more); a
    name without a date gives NULL.
    """
    stem = F.substring_index(col(drop_file), ".", 1)
    stamp = F.substring(stem, -8, 8)
    named = (F.length(stem) > 9) & (F.substring(stem, -9, 1) == "_")
    return F.when(named, F.try_to_date(stamp, "ddMMyyyy"))


def point_decimal(text: str | Column) -> Column:
    """The text with every decimal comma replaced by a point."""
    return F.translate(col(text), ",", ".")


def is_plain_decimal(text: str | Column) -> Column:
    """True when the text is a plain decimal number the amount column holds.

    NULL and empty text are not numbers. A number too wide for
    ``decimal(18,2)`` is not accepted either, so a valid row never overflows.
    """
    normalized = point_decimal(text)
    return F.coalesce(
        normalized.rlike(PLAIN_DECIMAL) & normalized.try_cast(AMOUNT_TYPE).isNotNull(),
        F.lit(False))


def parse_amount(text: str | Column) -> Column:
    """Decimal-comma text to ``decimal(18,2)``, rounded half up.

    Only call it on rows that passed :func:`is_plain_decimal`; under ANSI mode
    any other text fails the job, which is the point of validating first.
    """
    return point_decimal(text).cast(AMOUNT_TYPE)


def round_to_second(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` rounded to the nearest second, half a second up.

    The fraction is read with ``extract`` and added or removed as an interval,
    so the value never passes through a zoned timestamp.
    """
    ts = col(ts)
    fraction = F.extract(F.lit("SECOND"), ts) - F.second(ts)
    shift = F.when(fraction >= 0.5, F.lit(1) - fraction).otherwise(-fraction)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift)


def drop_last_char(text: str | Column) -> Column:
    """The text without its last character, whatever it is ('' stays '')."""
    text = col(text)
    return F.substring(text, F.lit(1), F.greatest(F.length(text) - 1, F.lit(0)))


def full_name(last: str | Column = "last_name", first: str | Column = "first_name",
              patronymic: str | Column = "patronymic") -> Column:
    """Names joined by single blanks; NULL when any part is NULL."""
    return F.concat(col(last), F.lit(" "), col(first), F.lit(" "), col(patronymic))


def longer_than(text: str | Column, limit: int) -> Column:
    """True when a non-NULL value has more than ``limit`` characters."""
    return F.coalesce(F.length(col(text)) > limit, F.lit(False))


def within_limits(limits: dict[str, int]) -> Column:
    """True when every column in ``limits`` is NULL or short enough."""
    cond = F.lit(True)
    for name, limit in limits.items():
        cond = cond & ~longer_than(name, limit)
    return cond


def midnight(date: str | Column) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    return col(date).cast("timestamp_ntz")


def expired_before(valid_to: str | Column, ts: str | Column) -> Column:
    """``valid_to < ts`` with the date counting as its midnight.

    A card valid to 1 March fails from 1 March 00:00:01; NULL gives NULL.
    """
    return midnight(valid_to) < col(ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def gap_hour_field(start: str | Column, end: str | Column) -> Column:
    """The hour field of the gap ``end - start``: floor(seconds / 3600) mod 24."""
    return F.pmod(F.floor(seconds_between(start, end) / 3600), F.lit(24))


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")
