"""Parsing and bucketing of match minutes such as ``64'`` and ``45+2'``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, struct, when, zeroifnull

from matchlake.functions.text import extract_or_null

FULL_TIME = 90

# 15-minute bucket labels with their inclusive upper bounds, and the label used after full time.
MINUTE_BUCKETS = {
    "0-15": 15,
    "16-30": 30,
    "31-45": 45,
    "46-60": 60,
    "61-75": 75,
    "76-90": 90,
}
AFTER_FULL_TIME = "90+"

# No match lasts longer than 120 minutes.
_MINUTE_PATTERN = "120|1[01][0-9]|[0-9]{1,2}"


def parse_minute(text: Column | str) -> Column:
    """Parse the leading minute, e.g. 45 for ``45+2'``; return null if missing or above 120."""
    return extract_or_null(text, rf"^ *+0*({_MINUTE_PATTERN})(?![0-9])").try_cast("int")


def parse_added_time(text: Column | str) -> Column:
    """Parse added time, e.g. 2 for ``45+2'`` or 0 if absent, as a double to avoid overflow."""
    return zeroifnull(
        extract_or_null(text, r"^ *+[0-9]++\+([0-9]++)").try_cast("double")
    )


def match_clock(text: Column | str) -> Column:
    """Return a struct of ``minute`` and ``added`` that sorts chronologically."""
    return struct(
        parse_minute(text).alias("minute"), parse_added_time(text).alias("added")
    )


def parse_digits_as_minute(text: Column | str) -> Column:
    """Strip non-digits and parse the rest as a minute, so ``45+2'`` becomes 452 and yields null."""
    return parse_minute(regexp_replace(text, "[^0-9]+", ""))


def minute_bucket(minute: Column, added_time: Column | None = None) -> Column:
    """Return the 15-minute bucket label. Added time at minute 90 counts as after full time."""
    is_after_full_time = minute > FULL_TIME
    if added_time is not None:
        is_after_full_time = is_after_full_time | (
            (minute == FULL_TIME) & (added_time > 0)
        )
    bucket = when(is_after_full_time, AFTER_FULL_TIME)
    for label, last_minute in MINUTE_BUCKETS.items():
        bucket = bucket.when(minute <= last_minute, label)
    return bucket
