"""UTC time arithmetic that is independent of the session time zone.

All timestamps use ``TIMESTAMP_NTZ``. ``from_unixtime``, ``date_format`` and ``date_trunc`` are
avoided because they convert through the session time zone and shift times around DST transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH = -62_135_596_800
MAX_EPOCH = 253_402_300_799


def seconds_to_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Convert integer epoch seconds to a UTC timestamp."""
    return F.timestamp_add(
        "SECOND", epoch, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_to_datetime_text(epoch: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return epoch_to_timestamp(epoch).cast("string")


def epoch_to_date_hour(epoch: Column | str) -> tuple[Column, Column]:
    """Convert epoch seconds to the forecast table's ``date`` and ``hour`` (``HH:mm:ss``) columns."""
    timestamp = epoch_to_timestamp(epoch)
    return timestamp.cast("date").alias("date"), F.substring(
        timestamp.cast("string"), 12, 8
    ).alias("hour")


def date_hour_to_epoch(date: Column | str, hour: Column | str) -> Column:
    """Convert ``date`` and ``hour`` to epoch seconds; the inverse of :func:`epoch_to_date_hour`."""
    hours, minutes, secs = (
        F.substring(hour, start, 2).cast("int") for start in (1, 4, 7)
    )
    return (
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
        + hours * SECONDS_PER_HOUR
        + minutes * 60
        + secs
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight."""
    return (
        F.hour(timestamp) * SECONDS_PER_HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to midnight."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(timestamp), start_of_day(timestamp))
