"""Date and timestamp expressions.

All timestamps in the library are timezone-naive and represent UTC. None of these expressions
depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

_ISO_TIME_PATTERN = (
    r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"\s*(?:Z|([+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?))?\s*$"
)
_EPOCH_UNITS = {
    "SECOND": timedelta(seconds=1),
    "MILLISECOND": timedelta(milliseconds=1),
}


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for ``value`` in UTC."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def date_lit(value: datetime) -> Column:
    """Return a literal for the UTC date of ``value``."""
    return F.lit(as_utc(value).date())


def within_days(timestamp_col: str, as_of: datetime, days: int | None) -> Column:
    """Return whether a timestamp is at most ``days`` days before ``as_of``; ``None`` means no limit."""
    if days is None:
        return F.lit(True)
    return F.col(timestamp_col) >= timestamp_lit(as_of - timedelta(days=days))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC; null if invalid or outside years 1 to 9999."""
    local_ts = F.regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    offset_hhmm = F.rpad(
        F.replace(F.regexp_extract(text, _ISO_TIME_PATTERN, 2), F.lit(":")), 5, "0"
    ).cast("int")
    utc_ts = local_ts - F.make_dt_interval(
        hours=(offset_hhmm / 100).cast("int"), mins=offset_hhmm % 100
    )
    return F.when(
        (utc_ts >= timestamp_lit(datetime.min))
        & (utc_ts <= timestamp_lit(datetime.max)),
        utc_ts,
    )


def to_utc(value: Column, data_type: DataType) -> Column:
    """Convert a string, date, ``timestamp`` or ``timestamp_ntz`` to a UTC ``timestamp_ntz``."""
    if isinstance(data_type, StringType):
        return parse_time(value)
    if isinstance(data_type, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), timestamp_lit(EPOCH)
        )
    return value.cast("timestamp_ntz")


def from_epoch(unix_time: Column, unit: str) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp; null outside years 1 to 9999."""
    resolution = _EPOCH_UNITS[unit]
    in_range = unix_time.between(
        (datetime.min - EPOCH) // resolution, (datetime.max - EPOCH) // resolution
    )
    return F.when(in_range, F.timestamp_add(unit, unix_time, timestamp_lit(EPOCH)))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours as a decimal with microsecond resolution."""
    return (end - start).cast("decimal(20,6)") / 3600
