"""Timestamp parsing and date arithmetic in UTC, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# Output format for timestamps. It is lossless and round-trips through parse_utc.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-9]{2}"
_ISO_8601_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_ZONE_PATTERN})?)?\z"
_VALID_TIMESTAMP_RANGE = ("0001-01-01 00:00:00Z", "9999-12-31 23:59:59.999999Z")


def parse_utc(trimmed: Column, time_format: str | None = None) -> Column:
    """Parse a date or timestamp as ISO 8601, or with the given Spark datetime pattern.

    Values without a time zone are treated as UTC; other formats and invalid values return null. A plain cast
    would also accept ``2025`` or ``10:30`` and would use the session time zone.
    """
    if time_format:
        if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
            trimmed = F.concat(trimmed, F.lit("|Z"))
            time_format = f"{time_format}'|'X"
        time = F.try_to_timestamp(trimmed, F.lit(time_format))
        return F.when(
            time.between(
                *[F.lit(bound).cast("timestamp") for bound in _VALID_TIMESTAMP_RANGE]
            ),
            time,
        )
    utc_suffix = (
        F.when(F.length(trimmed) == len("yyyy-mm-dd"), " 00:00:00Z")
        .when(
            trimmed.endswith("Z")
            | F.substring(trimmed, -len("+hh:mm"), 1).isin("+", "-"),
            "",
        )
        .otherwise("Z")
    )
    return F.when(
        trimmed.rlike(_ISO_8601_PATTERN),
        F.concat(trimmed, utc_suffix).try_cast("timestamp"),
    )


def format_iso_utc(time: Column) -> Column:
    """Format a timestamp as a UTC string that round-trips through ``parse_utc``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional seconds from ``start`` to ``end``, or null if either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / HOUR) * HOUR)
