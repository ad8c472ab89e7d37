"""Date and timestamp helpers for argument validation and column arithmetic."""

from __future__ import annotations

import contextlib
import datetime as dt
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    timestamp_micros,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType

DateLike = str | dt.date

MICROS_PER_DAY = 86_400_000_000

# Matches a year-month-day string with year >= 1. Zero padding is optional for month and day.
_DAY_TEXT = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_EPOCH = dt.date(1970, 1, 1)
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_date(value: DateLike) -> dt.date:
    """Convert ``value`` to a date, raising ``ValueError`` if it is not a valid date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and re.fullmatch(_DAY_TEXT, value):
        with contextlib.suppress(ValueError):
            return dt.date(*map(int, value.split("-")))
    raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")


def days_before(date: DateLike, days: int) -> dt.date:
    """Subtract ``days`` days from ``date``."""
    return as_date(date) - dt.timedelta(days=days)


def to_micros(duration: dt.timedelta) -> int:
    """Convert a positive duration to microseconds."""
    if duration <= dt.timedelta(0):
        raise ValueError(f"expected a positive duration, got {duration}")
    return duration // dt.timedelta(microseconds=1)


def date_literal(value: DateLike) -> Column:
    """Return ``value`` as a date literal column."""
    return expr(f"DATE '{as_date(value).isoformat()}'")


def is_in_epoch_days(date_col: str, epoch_days: Collection[int | None]) -> Column:
    """Check whether ``date_col`` is in ``epoch_days``. A ``None`` entry matches null dates."""
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    )
    condition = expr(f"`{date_col}` IN ({dates_sql})") if dates_sql else lit(False)
    return condition | col(date_col).isNull() if None in epoch_days else condition


def parse_date(text_col: str, fmt: str | None = None) -> Column:
    """Parse ``text_col`` as a date, returning null for invalid values.

    By default the whole string must be year-month-day in ASCII digits. A plain Spark cast would
    also accept ``2024-03`` or surrounding whitespace. ``fmt`` is a Spark datetime pattern.
    """
    if fmt is not None:
        return try_to_date(text_col, fmt)
    return when(
        col(text_col).rlike(rf"\A{_DAY_TEXT}\z"), col(text_col).try_cast("date")
    )


def date_from_epoch_days(epoch_days: Column) -> Column:
    """Convert days since 1970-01-01 to a date, returning null outside the years 1 to 9999."""
    in_range = epoch_days.between(
        (dt.date.min - _EPOCH).days, (dt.date.max - _EPOCH).days
    )
    return when(in_range, date_from_unix_date(epoch_days.cast("int")))


def full_weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the complete seven-day periods from ``start_date`` to ``end_date``."""
    return floor(datediff(end_date, start_date) / 7).cast("int")


def epoch_micros(ts_col: str) -> Column:
    """Convert a TIMESTAMP or TIMESTAMP_NTZ column to microseconds since the Unix epoch.

    TIMESTAMP_NTZ uses the cheaper cast only in a UTC session; in other time zones a DST gap could
    reorder values. Spark constant-folds the check during query planning.
    """
    return expr(
        f"""IF(typeof(`{ts_col}`) = 'timestamp_ntz' AND current_timezone() NOT IN ('UTC', 'Etc/UTC'),
               CAST(CAST(`{ts_col}` - {_EPOCH_NTZ} AS DECIMAL(18, 6)) * 1000000 AS BIGINT),
               unix_micros(CAST(`{ts_col}` AS TIMESTAMP)))"""
    )


def from_epoch_micros(micros: Column, timestamp_type: DataType) -> Column:
    """Convert epoch microseconds to ``timestamp_type``. The inverse of :func:`epoch_micros`."""
    if isinstance(timestamp_type, TimestampNTZType):
        return expr(_EPOCH_NTZ) + expr("INTERVAL 1 MICROSECOND") * micros
    return timestamp_micros(micros)


def micros_since_midnight(ts_col: str) -> Column:
    """Return a timestamp's time of day in microseconds since midnight."""
    return epoch_micros(ts_col) - expr(
        f"unix_date(to_date(`{ts_col}`)) * {MICROS_PER_DAY}"
    )
