"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

from txrisk.functions.columns import to_column
from txrisk.functions.numbers import integer_divide

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_DAYS_AFTER_SUNDAY = 4

# A whole number of days, about 2000 years. See to_window_timestamp.
_WINDOW_TIME_OFFSET_MS = 730_000 * DAY

# Spark timestamps overflow beyond about 9.2e15 epoch milliseconds.
_MAX_TIMESTAMP_MS = 9 * 10**15


def epoch_millis(iso_timestamp: str) -> int:
    """Convert an ISO 8601 string to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // timedelta(
        milliseconds=1
    )


def timestamp_literal(iso_timestamp: str) -> Column:
    """Convert an ISO 8601 string to a timestamp literal."""
    return timestamp_millis(lit(epoch_millis(iso_timestamp)))


def floor_to_period(time: Column | str, period: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned ``period``, including times before 1970."""
    return to_column(time) - pmod(time, lit(period))


def period_index(time: Column | str, period: int) -> Column:
    """Return the index of the epoch-aligned ``period`` containing ``time``."""
    return integer_divide(floor_to_period(time, period), period)


def valid_millis_or_null(millis: Column | str) -> Column:
    """Return ``millis``, or null if it is outside the supported timestamp range."""
    return when(
        to_column(millis).between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS),
        to_column(millis),
    )


def period_start(millis: Column | str, period_ms: int) -> Column:
    """Return the result of :func:`floor_to_period` as a timestamp."""
    return timestamp_millis(floor_to_period(millis, period_ms))


def truncate_to_second(millis: Column | str) -> Column:
    """Convert ``millis`` to a timestamp truncated to the second."""
    return period_start(millis, SECOND)


def tumbling_window(millis: Column | str, size_ms: int) -> list[Column]:
    """Return ``window_start`` and ``window_end`` grouping columns for the half-open window containing ``millis``."""
    start = floor_to_period(millis, size_ms)
    return [
        timestamp_millis(start).alias("window_start"),
        timestamp_millis(start + size_ms).alias("window_end"),
    ]


def to_window_timestamp(millis: Column | str) -> Column:
    """Return a shifted event time for Spark windows and watermarks; :func:`window_bounds` reverses the shift.

    The time is shifted forward because the watermark starts at 1970 and would drop rows at or before the epoch.
    """
    return timestamp_millis(to_column(millis) + _WINDOW_TIME_OFFSET_MS)


def window_bounds() -> list[Column]:
    """Return the unshifted ``window_start`` and ``window_end`` of a ``window`` over :func:`to_window_timestamp`."""
    return [
        timestamp_millis(unix_millis(f"window.{bound}") - _WINDOW_TIME_OFFSET_MS).alias(
            f"window_{bound}"
        )
        for bound in ("start", "end")
    ]


def format_interval(millis: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{millis} milliseconds"


def utc_date(millis: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_index(millis, DAY).cast("int"))


def hour_of_day(millis: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period_index(millis, HOUR), lit(24)).cast("int")


def day_of_week(millis: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return (
        pmod(period_index(millis, DAY) + _EPOCH_DAYS_AFTER_SUNDAY, lit(7)) + 1
    ).cast("int")


def format_utc_timestamp(millis: Column, separator: str = " ") -> Column:
    """Format ``millis`` as a UTC string such as ``2025-03-01 08:05:09``."""
    minute, second = (
        pmod(period_index(millis, unit), lit(60)) for unit in (MINUTE, SECOND)
    )
    time_of_day = format_string("%02d:%02d:%02d", hour_of_day(millis), minute, second)
    return concat(utc_date(millis).cast("string"), lit(separator), time_of_day)


def format_iso_timestamp(millis: Column) -> Column:
    """Format ``millis`` as an ISO 8601 string in UTC, such as ``2025-03-01T08:05:09.120``."""
    return concat(
        format_utc_timestamp(millis, "T"),
        format_string(".%03d", pmod(millis, lit(SECOND))),
    )
