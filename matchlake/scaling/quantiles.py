"""Exact quantiles from value counts, without collecting a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchlake.scaling import windows


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that ``quantile`` needs to per-group value counts."""
    cumulative_df = windows.running_totals(
        counts_df, keys, [value_col], {"_last_place": col(count_col)}
    )
    return windows.with_group_aggregates(
        cumulative_df, keys, {"_places": F.sum(count_col)}
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Return an aggregate for the value at ascending rank ``ceil(percentile * n / 100)`` of n."""
    reaches_rank = col("_last_place") * 100 >= col("_places") * percentile
    return F.min(when(reaches_rank, col(value_col)))
