"""Time arithmetic on wall-clock (``TIMESTAMP_NTZ``) columns, independent of session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def iso_weekday(c: Column | str) -> Column:
    """Weekday of a date or timestamp with Monday 1 and Sunday 7."""
    return F.weekday(_col(c)) + F.lit(1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), _col(c))


def time_bucket(c: Column | str, width_micros: int) -> Column:
    """Index of the fixed-width time slot holding a wall-clock time (a join key for ranges)."""
    return F.floor(epoch_micros(c) / F.lit(width_micros)).cast("long")


MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS
