"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so the callers stay inside
whole-stage code generation; there is no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading time: day/month/four-digit year, one space, hour:minute
# with an optional :second. Day, month and hour take one or two digits.
READING_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_time(text: str | Column) -> Column:
    """Parse day-first reading text into a UTC instant, or null.

    The text must match ``READING_TIME_PATTERN`` exactly; the parser then
    rejects impossible calendar dates (31 April, 29 February 2023, day 0)
    and out-of-range clock fields (hour 24, second 60) with null instead of
    an error, so callers can quarantine them. An explicit +00:00 offset is
    appended before parsing, so the result never depends on the session
    time zone.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("d/M/yyyy H:mm[:ss] XXX"))
    return F.when(t.rlike(READING_TIME_PATTERN), parsed)


def utc_month(ts: str | Column) -> Column:
    """Month of year (1-12) of an instant, read in UTC whatever the session time zone."""
    return F.month(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_date(seconds: Column) -> Column:
    """The date in UTC of an instant given in seconds since 1970."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def reading_period(text: str | Column) -> Column:
    """Month of year (1-12) of reading text; the year is ignored.

    Null whenever ``reading_time`` is null, so the two always agree.
    """
    return utc_month(reading_time(text))


def node_parts(node: str | Column) -> tuple[Column, Column, Column]:
    """Split ``CONTINENT-COUNTRY[-STATE]`` at '-' or '.'; absent pieces are null."""
    pieces = F.split(_col(node), r"[-.]")
    return F.get(pieces, 0), F.get(pieces, 1), F.get(pieces, 2)


def generator_parts(name: str | Column) -> dict[str, Column]:
    """Decode ``COUNTRY[-STATE]_Fuel_Plant``; the plant keeps any further '_'."""
    pieces = F.split(_col(name), "_", 3)
    place = F.get(pieces, 0)
    place_pieces = F.split(place, "-", 2)
    return {
        "place": place,
        "country": F.get(place_pieces, 0),
        "state": F.get(place_pieces, 1),
        "fuel": F.get(pieces, 1),
        "plant": F.get(pieces, 2),
    }


def name_place(name: str | Column) -> Column:
    """Text before the first '_' (a country or country-state place)."""
    return F.get(F.split(_col(name), "_", 2), 0)


def month_of_label(label: str | Column) -> Column:
    """``M7`` -> 7."""
    return F.regexp_replace(_col(label), "^M", "").try_cast("int")


def matches_none(text: str | Column, literals: list[str]) -> Column:
    """True when the text contains none of the literals; a null text passes."""
    t = _col(text)
    hit = F.lit(False)
    for lit in literals:
        hit = hit | t.contains(lit)
    return ~F.coalesce(hit, F.lit(False))


def strict_sum(value: str | Column) -> Column:
    """Sum that is null as soon as one input is null (spreadsheet semantics)."""
    v = _col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division where a zero divisor gives +/-Infinity (or NaN for 0/0)."""
    n, d = _col(numerator), _col(denominator)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n > 0), F.lit(float("inf")))
        .when((d == 0) & (n < 0), F.lit(float("-inf")))
        .when(d == 0, F.lit(float("nan")))
        .otherwise(F.try_divide(n, d))
    )


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in hours, as a double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(3.6e9)
