"""UTC date and time arithmetic on epoch timestamps.

Nothing here depends on the session time zone or on ANSI mode. Timestamps
outside the years 1 to 9999 convert to null, so an invalid source timestamp
cannot fail a job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def floor_to(value: Column | str, step: int) -> Column:
    """Floor an integer (including negatives) to a multiple of ``step`` using 64-bit arithmetic."""
    return F.try_subtract(value, F.pmod(value, F.lit(step).cast("bigint")))


def floor_div(value: Column | str, step: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def millis_to_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(millis, 1_000)


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return the epoch seconds if they fall in the years 1 to 9999, otherwise null."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        floor_div(valid_epoch_or_null(seconds), SECONDS_PER_DAY).cast("int")
    )


def date_id(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd``."""
    return epoch_seconds_to_date(seconds).cast("string")


def date_key(date_str: Column | str) -> Column:
    """Convert a ``yyyy-MM-dd`` string to a ``yyyyMMdd`` integer."""
    return F.replace(date_str, F.lit("-")).cast("int")


def clock_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.timestamp_add("SECOND", valid_epoch_or_null(seconds), F.expr(_EPOCH)).cast(
        "string"
    )


def clock_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to epoch seconds; null for other formats or invalid dates."""
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.unix_seconds(utc_timestamp))


def clock_date_id(text: Column) -> Column:
    """Extract ``yyyy-MM-dd`` from a timestamp string; null if :func:`clock_seconds` rejects it."""
    return F.when(clock_seconds(text).isNotNull(), F.substring(text, 1, 10))


def date_to_epoch_seconds(day: date) -> int:
    """Return the epoch seconds at the start of ``day`` in UTC."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
