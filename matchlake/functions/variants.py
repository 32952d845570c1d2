"""Strict JSON parsing and type checks for Spark ``VARIANT`` values."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    is_variant_null,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    when,
)

# A JSON object whose fields may have any type.
VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"

# Casting to a struct distinguishes objects from other values without copying their fields.
ANY_OBJECT = "STRUCT<absent: STRING>"

# Spark preserves a number's value but not its formatting, so 2.0 would round-trip as 2. Such
# numbers are parsed as strings instead, wrapped in a marker that does not occur in the input.
_NUMBER_MARKER = uuid.uuid4().hex
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,18}+)(?![0-9.eE])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)((?>{_NUMBER_PATTERN}))(?!\s*:)'


def mark_numbers(text: Column | str) -> Column:
    """Encode JSON numbers that parsing would reformat as marker-wrapped strings."""
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, rf'$1"{_NUMBER_MARKER}$2\{_NUMBER_MARKER}"'
    )


def restore_numbers(text: Column) -> Column:
    """Convert marker-wrapped strings in JSON text back to numbers."""
    return replace(replace(text, lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"'))


def strip_number_markers(fields: Column, text: Column) -> Column:
    """Strip number markers from an object, reparsing its JSON text only if it has any (rare)."""
    unmarked_fields = from_json(replace(text, lit(_NUMBER_MARKER)), VARIANT_MAP_TYPE)
    return when(text.contains(_NUMBER_MARKER), unmarked_fields).otherwise(fields)


def json_type(value: Column) -> Column:
    """Return the JSON type (object, array, string, number, boolean, null), or NULL if missing."""
    return (
        when(value.try_cast(ANY_OBJECT).isNotNull(), "object")
        .when(value.try_cast(f"ARRAY<{ANY_OBJECT}>").isNotNull(), "array")
        .when(json_string(value).isNotNull(), "string")
        .when(schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(is_variant_null(value), "null")
        .when(value.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    text = value.try_cast("string")
    return when(
        (schema_of_variant(value) == "STRING") & ~text.startswith(_NUMBER_MARKER), text
    )


def json_integer(value: Column) -> Column:
    """Return the value if it is an unquoted integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_text(value: Column) -> Column:
    """Return strings unchanged, numbers and booleans as their original text, and null for null."""
    return replace(value.try_cast("string"), lit(_NUMBER_MARKER))
