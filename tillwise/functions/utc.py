"""UTC calendar arithmetic.

All values are derived from epoch time, so day and hour boundaries are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def period_number(timestamp: Column | str, period_seconds: float) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str = "event_timestamp") -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str = "event_timestamp") -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY))


def utc_week(timestamp: Column | str = "event_timestamp") -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str = "event_timestamp") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to the timestamp, unaffected by daylight saving time transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``. Comparing a timestamp column with it allows predicate pushdown."""
    return datetime.combine(day, time.min, UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (timestamp.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)
