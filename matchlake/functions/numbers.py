"""Numeric parsing of dirty strings, and exact rounding.

Every parser validates the format before casting. This makes the accepted formats independent of
the session's ANSI mode and avoids a JVM exception for each malformed value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    nanvl,
    octet_length,
    replace,
    tanh,
    try_divide,
    try_multiply,
    when,
)

from matchlake.functions.text import stripped_match

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; return null on invalid input or overflow."""
    return stripped_match(text, _INTEGER_PATTERN).try_cast(data_type)


def score(text: Column) -> Column:
    """Parse a team's score as a 32-bit integer. The common single-digit case skips the regex."""
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_single_digit, text.try_cast("int")).otherwise(
        parse_integer(text, "int")
    )


def lenient_number(text: Column | str) -> Column:
    """Parse a finite double, allowing percent signs, a decimal comma or an exponent."""
    normalized = replace(replace(text, lit("%")), lit(","), lit("."))
    number = stripped_match(normalized, _DECIMAL_PATTERN + _EXPONENT_PATTERN).try_cast(
        "double"
    )
    # Modulo infinity preserves finite values and turns overflows into NaN, with a single parse.
    return nanvl(number % float("inf"), lit(None))


def statistic_digits(text: Column | str) -> Column:
    """Extract the decimal string from a statistic such as ``' 54%'``; return null if invalid.

    The result is a string so the caller can cast it to a double or, for exact sums, to a decimal.
    """
    return stripped_match(replace(text, lit("%")), _DECIMAL_PATTERN)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to two decimals, with no intermediate float error.

    ``total`` must be an integer or decimal, and ``count`` must be positive.
    """
    half_hundredths = call_function("div", total, count * expr("0.005BD"))
    hundredths = half_hundredths - call_function("div", half_hundredths, lit(2))
    return hundredths / 100.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return try_divide(try_multiply(part, lit(100.0)), total)


def soft_clip(value: Column, scale: float) -> Column:
    """Smoothly limit the magnitude to ``scale`` with tanh. Much smaller values barely change."""
    return tanh(value / scale) * scale
