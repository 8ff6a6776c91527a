"""Column expressions: reading-time parsing, name decoding, safe arithmetic."""

from meritgrid.functions.columns import (
    READING_TIME_PATTERN,
    generator_parts,
    hours_between,
    matches_none,
    month_of_label,
    name_place,
    node_parts,
    ratio,
    reading_period,
    reading_time,
    strict_sum,
    utc_date,
    utc_month,
)

__all__ = [
    "READING_TIME_PATTERN",
    "generator_parts",
    "hours_between",
    "matches_none",
    "month_of_label",
    "name_place",
    "node_parts",
    "ratio",
    "reading_period",
    "reading_time",
    "strict_sum",
    "utc_date",
    "utc_month",
]
