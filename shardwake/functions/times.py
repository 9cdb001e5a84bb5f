"""Arithmetic on timezone-naive UTC timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def floor_hours(ts: Column, hours: int = 1) -> Column:
    """Truncate ``ts`` to the start of its ``hours``-hour window, with windows aligned to midnight."""
    hour = F.hour(ts) - F.hour(ts) % hours
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), hour, F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    min_seconds, max_seconds = (
        (limit - EPOCH) // timedelta(seconds=1)
        for limit in (datetime.min, datetime.max)
    )
    return F.when(
        seconds.between(min_seconds, max_seconds),
        timestamp_ntz_lit(EPOCH) + F.make_dt_interval(secs=seconds),
    )
