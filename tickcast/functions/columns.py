"""Null-safe arithmetic and UTC calendar expressions.

Calendar parts are computed from epoch microseconds, so results are the same
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def sign(c) -> Column:
    """-1, 0 or 1 as an int."""
    return F.signum(col(c)).cast("int")


def floor_micros(ts, unit_micros: int) -> Column:
    """Truncate a timestamp to a whole multiple of ``unit_micros`` since the epoch."""
    m = F.unix_micros(col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_hour(ts) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return (F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts) -> Column:
    """Day of week with Monday = 0 (1970-01-01 was a Thursday, day 3)."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY))
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")
