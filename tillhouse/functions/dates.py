"""Date and time expressions. Days and months use the session time zone, which is pinned to UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

_MICROS_PER_SECOND = 1_000_000


def as_utc(timestamp: datetime) -> datetime:
    """Interpret a naive datetime as UTC; return a timezone-aware datetime unchanged."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")


def tumbling_window_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(width // timedelta(microseconds=1)))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, floored to whole seconds. The result may be negative."""
    micros = unix_micros(end) - unix_micros(start)
    floored_micros = micros - pmod(micros, lit(_MICROS_PER_SECOND))
    return (floored_micros / _MICROS_PER_SECOND).cast("long")
