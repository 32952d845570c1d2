"""Helpers for preserving input rows through an operator and joining results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from matchlake.llm.columns import or_empty
from matchlake.scaling.scratch import materialize
from matchlake.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing columns of the same name."""
    replaced = {name.lower() for name in results}
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    # Compute the results first: in a single select, a lambda in a result expression would resolve
    # to an unpacked column instead of the temporary column of the same name.
    computed = packed.select(
        "row", *(column.alias(name) for name, column in results.items())
    )
    return computed.select(*(col("row")[name].alias(name) for name in names), *results)


def row_hash() -> Column:
    """Hash the packed row, regardless of its column types, for deterministic tie-breaking."""
    return xxhash64(col("row").cast("string"))


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    content_hash = xxhash64(*map(or_empty, content_columns))
    return struct(col(id_column).alias("id"), content_hash.alias("version"))


def exclude_documents(df: DataFrame, key: Column, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the ``document`` column of ``exclusions``.

    Materializing the excluded keys gives Spark their size, so the anti join avoids shuffling ``df``
    whenever they are small enough to broadcast.
    """
    keys = materialize(exclusions.select("document"))
    return unpack_rows(pack_rows(df, document=key).join(keys, "document", "left_anti"))


def checkpoint_to_scratch(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to a scratch table and immediately clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)
