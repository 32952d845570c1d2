"""Skew handling for operators that are cheap on regular groups but need another plan for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize, materialize_if_large
from matchlake.scaling.sizes import fits_one_task, repartition_by_keys

GROUP_ROWS_SETTING = "spark.matchlake.maxGroupRows"
DEFAULT_GROUP_ROWS = 5_000_000

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(df: DataFrame) -> int:
    """Return the session's row count threshold above which a group is considered hot."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    regular_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply ``regular_transform`` to groups that fit in one task and ``hot_transform`` to the rest.

    Group sizes are counted unless the input is too small to contain a hot group. If ``keys`` is
    empty, all rows form a single group.
    """
    if not keys:
        return regular_transform(df) if fits_one_task(df) else hot_transform(df)
    df = materialize_if_large(df)
    if fits_one_task(df):
        return regular_transform(df)
    max_rows = max_group_rows(df)
    hot_keys_df = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    if hot_keys_df.isEmpty():
        return regular_transform(df)
    return regular_transform(
        lookup_join(df, hot_keys_df, keys, "left_anti")
    ).unionByName(hot_transform(lookup_join(df, hot_keys_df, keys, "left_semi")))


def apply_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Apply a transform with no cross-group dependencies, shuffling regular groups only once.

    Hot groups are not repartitioned by key. They use ``hot_transform`` if given, else ``transform``.
    """

    def repartition_and_transform(groups_df: DataFrame) -> DataFrame:
        return transform(repartition_by_keys(groups_df, *keys) if keys else groups_df)

    return apply_by_group_size(
        df, keys, repartition_and_transform, hot_transform or transform
    )
