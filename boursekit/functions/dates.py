"""Calendar helpers. Exchange time is UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO weekday numbers for Saturday and Sunday.
WEEKEND = (6, 7)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return `dt` (default: now) as a timestamp literal. A naive datetime is treated as UTC."""
    dt = dt or datetime.now(timezone.utc)
    return F.lit(
        (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)).isoformat()
    ).cast("timestamp")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` holding the UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column) -> Column:
    """Return the Monday of the ISO week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def last_business_day(day: Column, weekend: Collection[int] = WEEKEND) -> Column:
    """Return the latest date on or before `day` whose ISO weekday is not in `weekend`."""
    days_back = [
        next(offset for offset in range(7) if (weekday - offset) % 7 + 1 not in weekend)
        for weekday in range(7)
    ]
    return F.date_sub(day, F.element_at(F.lit(days_back), iso_weekday(day)))
