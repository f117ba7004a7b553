"""Expressions for timezone-naive pump timestamps. Results do not depend on the session time zone or on DST."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpcast.functions.columns import as_column

# Device timestamp format, e.g. "1/5/2024 3:05:00 PM". In Spark regexes, \d matches only ASCII digits.
DEVICE_TIME_SHAPE = r"\A\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M\z"

# Captures month, day, year and time of day. Requires a nonzero year and an hour in 1..12.
_DEVICE_TIME_PARTS = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) ((?:1[0-2]|0?[1-9]):\d\d:\d\d) [AP]M\z"
)


def has_device_time_shape(text: Column | str) -> Column:
    """Check whether the entire string matches the device timestamp format. The date may still be invalid."""
    return as_column(text).rlike(DEVICE_TIME_SHAPE)


def parse_device_time(text: Column | str) -> Column:
    """Parse a device timestamp as ``timestamp_ntz``; return null if it is malformed or not a valid date and time.

    One regex validates the string and reorders it to ISO order, replacing non-matching input. The cast then
    validates the date. ``try_to_timestamp`` would be slower, more lenient, and dependent on the session time zone.
    """
    text = as_column(text)
    timestamp_12h = F.regexp_replace(
        text, f"{_DEVICE_TIME_PARTS}|(?s).+", "$3-$1-$2 $4"
    ).try_cast("timestamp_ntz")
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return timestamp_12h + F.expr("interval 12 hours") * half_day_offset


def device_date_text(text: Column | str) -> Column:
    """Extract the date string from a device timestamp, stripping leading zeros so that each day has a single form."""
    return F.replace(
        F.ltrim(F.substring_index(text, " ", 1), F.lit("0")), F.lit("/0"), F.lit("/")
    )


def calendar_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def calendar_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(calendar_day(timestamp), "month")


def epoch_day(date: Column | str) -> Column:
    """Return the number of days since 1970-01-01.

    Use this in filters: Spark rebases pushed-down dates to the hybrid Julian/Gregorian calendar, which skips ten days.
    """
    return F.unix_date(date)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")
