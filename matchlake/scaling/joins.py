"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle. A plain
    join to a just-computed aggregate does not meet that condition, but the null-safe join keys
    used here always get their own shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, along with any ``extra_aggs``.

    This uses an aggregate rather than a window, so each task shuffles one candidate per key
    regardless of how many duplicates it holds.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_latest"), *extra_aggs
    )
    return latest_df.select("*", "_latest.*").drop("_latest")
