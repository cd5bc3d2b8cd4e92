"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark JSON and CSV options: ISO 8601, with a mandatory offset on time-zone-aware timestamps.
ISO_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ISO_READ_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]",
    "enableDateTimeParsingFallback": "false",
}


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time."""
    return timestamp_micros(unix_micros(timestamp) + _to_micros(duration))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(interval))))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    epoch_days = floor(unix_seconds(timestamp) / DAY.total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
