"""Salted hashing and masking of names."""

import json
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, length, lit, sha2, substring, when

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON paths to name fields, as a nested mapping of keys. An empty mapping marks a field to mask.
NamePaths = Mapping[str, "NamePaths"]

# The separator between salt and value in the hash input, and the suffix of a masked name.
TOKEN_SEPARATOR = "|"
MASK = "***"


def salted_hash(value: Column | str, salt: Column) -> Column:
    """Return a deterministic SHA-256 token for the salted value. Nulls are preserved."""
    return sha2(concat(salt, lit(TOKEN_SEPARATOR), value), 256)


def masked(name: Column | str) -> Column:
    """Return the initial plus a fixed-length mask that hides the name's length; null if empty."""
    return when(length(name) > 0, concat(substring(name, 1, 1), lit(MASK)))


def mask_json(text: Column, paths: NamePaths) -> Column:
    """Mask non-blank names at the given JSON paths, including inside arrays. Nulls are preserved.

    A value of an unexpected type may still contain a name, so this also masks strings found where
    a path expects an object, and the contents of objects found where it expects a name. Numbers
    elsewhere keep their original formatting.
    """

    def mask_document(document: str | None) -> str | None:
        if document is None:
            return None
        return _serialize_masked(
            json.loads(document, parse_int=_RawNumber, parse_float=_RawNumber), paths
        )

    @arrow_udf("STRING")
    def mask(documents: pa.Array) -> pa.Array:
        return pa.array(
            (mask_document(document.as_py()) for document in documents), pa.string()
        )

    return mask(text)


class _RawNumber(str):
    """A JSON number stored as its original text."""


def _serialize_masked(value: object, paths: NamePaths | None) -> str:
    """Serialize a parsed value to JSON with names masked. If ``paths`` is None, mask nothing."""
    if isinstance(value, list):
        return "[" + ",".join(_serialize_masked(entry, paths) for entry in value) + "]"
    if isinstance(value, dict):
        fields = (
            f"{_serialize_masked(key, None)}:{_serialize_masked(child, paths.get(key) if paths else paths)}"
            for key, child in value.items()
        )
        return "{" + ",".join(fields) + "}"
    if paths is not None and isinstance(value, str) and value.strip(" "):
        value = value[0] + MASK
    return (
        str(value)
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )
