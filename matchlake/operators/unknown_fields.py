"""Extraction of source fields that are not yet in the lake's schema (schema drift)."""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    parse_json,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from matchlake import schemas
from matchlake.frames import union_all
from matchlake.functions import variants
from matchlake.scaling.scratch import materialize
from matchlake.sources.match_json import MATCH_FIELDS

_MATCH_COLUMNS = ("source_file", "season", "round_no", "home", "away")

# The deepest known field, a card's player, is nested five levels deep.
_LEVELS_PER_PASS = 6


def extract_unknown_fields(bronze: DataFrame) -> DataFrame:
    """Return one row per match and scalar value at or under an unknown key, at any depth.

    ``path`` joins the keys with '.' and marks arrays with '[]', as in ``stats[].unit``. Nulls,
    empty containers and the contents of malformed known fields produce no rows.
    """
    root = _make_node(
        lit(""), lit(True), parse_json(variants.mark_numbers("match_json"))
    )
    nodes = bronze.select(*_MATCH_COLUMNS[:3], "clubs.*", inline(array(root)))
    known_keys, leaves = _known_keys(), []
    is_leaf = ~col("json_type").isin("object", "array")
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select(*_MATCH_COLUMNS, inline(_child_nodes(known_keys)))
        observation = Observation()
        typed = nodes.withColumn("json_type", variants.json_type(col("value")))
        staged = materialize(
            typed.observe(observation, count_if(~is_leaf).alias("containers"))
        )
        leaves.append(staged.filter(is_leaf))
        if not observation.get["containers"]:
            break
        nodes = staged.filter(~is_leaf)
    values = union_all(leaves).filter("json_type != 'null'")
    text = variants.json_text(col("value")).alias("value")
    return values.select(
        *_MATCH_COLUMNS, expr("substring(path, 2) AS path"), "json_type", text
    )


def _child_nodes(known_keys: Column) -> Column:
    """Return a node's children, excluding known leaves. Unknown leaves pass through unchanged."""
    path = col("path")
    known = col("known")
    value = col("value")

    def make_field_node(entry: Column) -> Column:
        is_known = known & array_contains(known_keys[path], entry["key"])
        return _make_node(
            concat(path, lit("."), entry["key"]), is_known, entry["value"]
        )

    fields = transform(
        map_entries(value.try_cast(variants.VARIANT_MAP_TYPE)), make_field_node
    )
    element_path = concat(path, lit("[]"))
    array_value = value.try_cast("ARRAY<VARIANT>")
    elements = transform(
        array_value, lambda element: _make_node(element_path, known, element)
    )
    children = (
        when(~known, coalesce(fields, elements, array(_make_node(path, known, value))))
        .when(size(known_keys[path]) > 0, fields)
        .otherwise(elements)
    )
    return F.filter(
        children, lambda child: ~child["known"] | known_keys[child["path"]].isNotNull()
    )


def _make_node(path: Column, known: Column, value: Column) -> Column:
    return struct(path.alias("path"), known.alias("known"), value.alias("value"))


def _known_keys() -> Column:
    """Map the path of each known container to its keys. Arrays map to an empty list."""
    schema = StructType.fromDDL(schemas.RAW_MATCHES)
    fields = [
        StructField(key, schema[name].dataType) for key, name in MATCH_FIELDS.items()
    ]
    keys_by_path = dict(_walk_containers("", StructType(fields)))
    return from_json(lit(json.dumps(keys_by_path)), "MAP<STRING, ARRAY<STRING>>")


def _walk_containers(path: str, data_type: DataType) -> Iterator[tuple[str, list[str]]]:
    if isinstance(data_type, ArrayType):
        yield path, []
        yield from _walk_containers(f"{path}[]", data_type.elementType)
    elif isinstance(data_type, StructType):
        yield path, data_type.names
        for field in data_type:
            yield from _walk_containers(f"{path}.{field.name}", field.dataType)
