"""Epoch-millisecond helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_to(ms: Column, step_ms: int | Column) -> Column:
    """Start of the step that holds ``ms`` (for example the minute or hour)."""
    return ms - F.pmod(ms, F.lit(step_ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of midnight UTC at the start of a DATE."""
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MS)


def utc_wall_time(ms: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", ms,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_text(ms: Column, fmt: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """An instant formatted in UTC, for example ``2015/01/01 00:00:00``."""
    return F.date_format(utc_wall_time(ms), fmt)
