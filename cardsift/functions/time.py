"""Arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel that sorts null timestamps after any real timestamp.
MAX_MICROS = 2**62

_EPOCH = datetime(1970, 1, 1)


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a naive datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(column: str | Column) -> Column:
    """Convert to epoch microseconds. Spark's built-in conversions depend on the session time zone and DST."""
    since_epoch = (
        F.col(column) if isinstance(column, str) else column
    ) - timestamp_lit(_EPOCH)
    return (since_epoch.cast("decimal(18,6)") * SECOND).cast("bigint")


def to_micros_nulls_last(column: str | Column) -> Column:
    return F.coalesce(to_micros(column), F.lit(MAX_MICROS))


def from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_lit(_EPOCH))


def shift_timestamp(column: str | Column, offset_micros: int) -> Column:
    return from_micros(to_micros(column) + offset_micros)


def micros_between(start: str | Column, end: str | Column) -> Column:
    return to_micros(end) - to_micros(start)


def floor_div(duration: Column, unit: int) -> Column:
    """Floor-divide a duration by ``unit`` without converting to floating point."""
    return F.call_function("div", duration - F.pmod(duration, F.lit(unit)), F.lit(unit))


def calendar_months_between(start: str | Column, end: str | Column) -> Column:
    """Count the month boundaries from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_month(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(F.col(column).cast("date"), "yyyy-MM")
