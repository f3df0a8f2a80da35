"""Strict parsing of the timestamp formats used in the logs. Assumes a UTC session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits, or return null if invalid."""
    return _parse_time(text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?")


def parse_log_time(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss``, or return null if invalid."""
    return _parse_time(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def _parse_time(text: Column, pattern: str) -> Column:
    # The regex validates the format; the cast rejects invalid values such as February 30.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp"))


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp with microsecond precision. Inverse of ``parse_iso_time``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def period_start(millis: Column, seconds: int) -> Column:
    """Return the start of the tumbling window of length ``seconds`` that contains ``millis``."""
    return from_epoch_ms(try_subtract(millis, pmod(millis, lit(seconds * 1000))))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
