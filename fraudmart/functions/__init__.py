"""Column expressions: parsing, rounding, names, dates and time gaps."""

from fraudmart.functions.columns import (
    date_lit, drop_date, drop_kind, drop_last_char, expired_before, full_name,
    gap_hour_field, is_plain_decimal, longer_than, midnight, ntz, parse_amount,
    point_decimal, round_to_second, seconds_between, within_limits)

__all__ = [
    "date_lit", "drop_date", "drop_kind", "drop_last_char", "expired_before",
    "full_name", "gap_hour_field", "is_plain_decimal", "longer_than", "midnight",
    "ntz", "parse_amount", "point_decimal", "round_to_second", "seconds_between",
    "within_limits"]
