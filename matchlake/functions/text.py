"""Blank checks, whitespace handling and name normalization."""

import json
import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    from_json,
    get,
    lit,
    nvl,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Matches any Unicode whitespace character.
WHITESPACE_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]"

# Placeholders that sources use for a missing name. Case-sensitive: 'NaN' could be a real name.
PLACEHOLDERS = ("", "-", "nan", "None", "null")

# Fast path: nearly all names use only these characters and single spaces, so a small translation
# table is enough.
_COMMON_CHAR_PATTERN = "[!-~À-ÅÇ-ÏÑ-ÖÙ-Ýà-åç-ïñ-öù-ý]"
_CLEAN_NAME_PATTERN = rf"^{_COMMON_CHAR_PATTERN}++(?: {_COMMON_CHAR_PATTERN}++)*+\z"

# No code point at or above this one decomposes into ASCII.
_END_OF_DECOMPOSABLE = 0x20000


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return trim(text) != ""


def extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first match, or null. Unlike ``nullif``, this runs the regex once."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def stripped_match(text: Column | str, pattern: str) -> Column:
    """Return the whitespace-trimmed text if it fully matches ``pattern``, otherwise null."""
    return extract_or_null(
        text, rf"^{WHITESPACE_PATTERN}*+({pattern}){WHITESPACE_PATTERN}*+\z"
    )


def fold_name(name: Column) -> Column:
    """Normalize a name to upper-case ASCII with single spaces; return null for a placeholder.

    Spellings that differ only in case, accents, ligatures or whitespace normalize to the same
    string. Spark has no NFKD function, but the ASCII part of a decomposition can be computed per
    character, so a translation table gives the same result without leaving the JVM.
    """
    single_char_map, multi_char_map = _ascii_forms()
    common_char_map = {
        char: folded
        for char, folded in single_char_map.items()
        if re.match(_COMMON_CHAR_PATTERN, char)
    }
    ascii_only = regexp_replace(
        _translate(_expand_multi_letter_chars(name, multi_char_map), single_char_map),
        r"\P{ASCII}+",
        "",
    )
    placeholder_pattern = (
        rf"^{WHITESPACE_PATTERN}*+(?:{'|'.join(PLACEHOLDERS)}){WHITESPACE_PATTERN}*+\z"
    )
    return (
        when(name.rlike(placeholder_pattern), None)
        .when(name.rlike(_CLEAN_NAME_PATTERN), _translate(name, common_char_map))
        .otherwise(trim(regexp_replace(ascii_only, f"{WHITESPACE_PATTERN}+", " ")))
    )


def _translate(name: Column, char_map: dict[str, str]) -> Column:
    return translate(name, "".join(char_map), "".join(char_map.values()))


def _expand_multi_letter_chars(name: Column, char_map: dict[str, str]) -> Column:
    """Expand the rare characters that map to multiple letters, which ``translate`` cannot do."""
    lookup = from_json(lit(json.dumps(char_map)), "MAP<STRING, STRING>")
    expanded = transform(split(name, ""), lambda char: nvl(lookup[char], char))
    return when(
        name.rlike(_character_class(char_map)), array_join(expanded, "")
    ).otherwise(name)


def _character_class(char_map: dict[str, str]) -> str:
    """Build a regex character class for the map's keys that rules out Latin-1 letters first."""
    codes = {ord(char) for char in char_map}
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )
    return rf"[[^\x00-\x7f\xc0-\xff]&&[{ranges}]]"


@cache
def _ascii_forms() -> tuple[dict[str, str], dict[str, str]]:
    """Build the upper-case ASCII mappings, split into single- and multi-character replacements."""
    single_char_map, multi_char_map = {}, {}
    for char in map(chr, range(_END_OF_DECOMPOSABLE)):
        if char.isascii() or unicodedata.decomposition(char):
            decomposed = unicodedata.normalize("NFKD", char)
            folded = "".join(filter(str.isascii, decomposed)).upper()
            if folded and folded != char:
                (single_char_map if len(folded) == 1 else multi_char_map)[char] = folded
    return single_char_map, multi_char_map
