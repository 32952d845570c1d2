"""Match date and audit timestamp helpers, independent of session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lpad,
    substring_index,
    unix_micros,
    when,
)

# day/month/year with a four- or two-digit year. Year 0000 is rejected.
DAY_FIRST_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?:(?!0000)[0-9]{4}|[0-9]{2})"

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
CENTURY_PIVOT = 69

_ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def day_first_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a date such as ``21/05/19`` or ``1/5/2019``; return null if malformed or invalid.

    A ``pivot`` of 100 maps every two-digit year to the 2000s.
    """
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    century = when(year.try_cast("int") >= pivot, "19").otherwise("20")
    iso_date = concat_ws("-", lpad(year, 4, century), month, day)
    return when(text.rlike(rf"^{DAY_FIRST_PATTERN}\z"), iso_date.try_cast("date"))


def utc_time(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone as UTC; return null for any other input."""
    return when(
        text.rlike(rf"^{_ISO_TIMESTAMP_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
