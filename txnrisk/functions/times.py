"""Time arithmetic on epoch milliseconds, so that no result depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def now() -> Column:
    """Return the query start time, truncated to milliseconds to match all other timestamps."""
    return timestamp_millis(unix_millis(current_timestamp()))


def period_start_ms(timestamp: Column | str, length_ms: int) -> Column:
    """Return the start, in epoch milliseconds, of the epoch-aligned period [start, end) containing `timestamp`."""
    millis = unix_millis(timestamp)
    return millis - pmod(millis, lit(length_ms))


def window_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`."""
    return timestamp_millis(period_start_ms(timestamp, minutes * MINUTE_MS))


def window_end(timestamp: Column | str, minutes: int) -> Column:
    """Return the exclusive end of the tumbling window containing `timestamp`."""
    return timestamp_millis(
        period_start_ms(timestamp, minutes * MINUTE_MS) + minutes * MINUTE_MS
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return signed milliseconds from `start` to `end`."""
    return unix_millis(end) - unix_millis(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed seconds from `start` to `end`, floored."""
    return floor(millis_between(start, end) / SECOND_MS)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return signed minutes from `start` to `end`, floored to seconds and then truncated toward zero."""
    return (whole_seconds_between(start, end) / 60).cast("long")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return fractional hours since midnight UTC."""
    return pmod(unix_millis(timestamp), lit(DAY_MS)) / HOUR_MS
