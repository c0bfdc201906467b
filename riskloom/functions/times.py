"""Date and time helpers that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

from riskloom.functions.numbers import floor_divide

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# Timestamp format: date, "T" or a space, time, optional fractional seconds, optional UTC offset.
LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_instant(text: Column) -> Column:
    """Parse a timestamp, assuming UTC if it has no offset; return null if invalid."""
    local_pattern = rf"\A(?!0000){LOCAL_TIME_PATTERN}"
    zoned_text = when(text.rlike(rf"{local_pattern}{ZONE_PATTERN}\z"), text).when(
        text.rlike(rf"{local_pattern}\z"), concat(text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor_divide(unix_micros(timestamp), DAY_MICROS))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_divide(unix_micros(timestamp), HOUR_MICROS) * HOUR_MICROS
    )


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the UTC hour, day of month, month, year and day of week (Monday is 0)."""
    date = utc_date(timestamp)
    epoch_hours = floor_divide(unix_micros(timestamp), HOUR_MICROS)
    return {
        "hour": pmod(epoch_hours, lit(24)).cast("int"),
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date),
        "dayofweek": weekday(date),
    }


def days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods (not calendar days) from ``start`` to ``end``, rounded down."""
    return floor_divide(unix_micros(end) - unix_micros(start), DAY_MICROS)
