"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
    when,
)

# In Java regexes, \s matches space and the five ASCII controls from tab to carriage return.
_WORD_PATTERN = r"\S+"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string. Accepts a column or a column name."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Apply ``or_empty`` and replace invalid UTF-8 bytes so Python can decode the text."""
    return make_valid_utf8(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lower case, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, as tokenized by ``words``."""
    return size(words(text)).cast("bigint")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after ``count`` words, preserving the original whitespace."""
    return array_join(F.slice(split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), "")


def collection_literal(value: list | dict, ddl: str) -> Column:
    """Build a large array or map as one literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), ddl)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into every lambda that references it and
    re-evaluate it for each array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def bisect_right(
    sorted_array: Column, key: Column, max_size: int = 2**31 - 1
) -> Column:
    """Count the elements of a sorted array that are at most ``key``, using binary search."""
    steps = collection_literal(
        [1 << bit for bit in reversed(range(max_size.bit_length()))], "ARRAY<INT>"
    )

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(sorted_array, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return bind(key, search)
