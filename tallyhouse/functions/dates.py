"""Date expressions that are independent of the locale and the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_seconds,
    weekday,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# A cast alone would also accept a bare year, a trailing time, padding and the year 0000.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string (``2024-1-5`` is accepted), returning null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def month_label(date: Column) -> Column:
    """Format a date as ``YYYY-MM``, which sorts chronologically."""
    return substring(date.cast("string"), 1, 7)


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return array(*map(lit, WEEKDAYS))[weekday(date)]


def is_weekend(date: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(date) >= WEEKDAYS.index("Saturday")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
