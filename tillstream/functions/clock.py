"""Event-time helpers. Dates, hours and time buckets are UTC, regardless of session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

# A row is on time if its event time is at most this far behind, or ahead of, its arrival time.
MAX_DELAY = timedelta(hours=2)
MAX_LEAD = timedelta(minutes=5)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Till timestamps outside 1970 to 2099 are treated as unset.
_MAX_VALID_MILLIS = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp()) * 1000 - 1


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def event_time(epoch_millis: Column | str = "created_time") -> Column:
    """Convert a till's epoch milliseconds to a timestamp, or null if missing or out of range."""
    millis = col(epoch_millis) if isinstance(epoch_millis, str) else epoch_millis
    return timestamp_millis(when(millis.between(0, _MAX_VALID_MILLIS), millis))


def is_on_time(timestamp: Column, arrival_col: str = "arrived_at") -> Column:
    delay = unix_micros(arrival_col) - unix_micros(timestamp)
    return delay.between(-micros(MAX_LEAD), micros(MAX_DELAY))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Apply floor division, exact for all 64-bit integers."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), micros(width))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(slot(timestamp, HOUR) * micros(HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")
