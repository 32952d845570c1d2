"""Window functions for groups of any size.

A standard window sorts each group in one task. That is fine for a group bounded by the calendar,
such as a club's seasons, but not for an open cup or a placeholder club with a third of all matches.

The functions here use a standard window for groups that are known to fit one task. They
range-partition hot groups into *slices*, consecutive ranges of the sort order that are evenly sized
regardless of skew, run the window within each slice, and then correct the results across slice
boundaries. Both paths return the same rows. Rows that tie in ``order_by`` must be interchangeable.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from matchlake.scaling.hot_groups import apply_within_groups
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize, materialize_if_large
from matchlake.scaling.sizes import fits_one_task, shuffle_partitions

Keys = Sequence[str]
Order = Sequence[Column | str]

_SLICE = "_slice"


def running_totals(
    df: DataFrame, keys: Keys, order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each non-null amount per group, including the current row."""

    def sum_in_window(groups_df: DataFrame, partition_keys: Keys = keys) -> DataFrame:
        window = _cumulative_window(_window(partition_keys, order_by))
        return groups_df.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    def sum_in_slices(groups_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            sum_in_window(_slice(groups_df, keys, order_by), [*keys, _SLICE])
        )
        slice_stats_df = sliced_df.groupBy(*keys, _SLICE).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        preceding_slices = _window(keys, [_SLICE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return _apply_slice_offsets(
            sliced_df,
            slice_stats_df,
            keys,
            {name: F.sum(name).over(preceding_slices) for name in amounts},
        )

    return apply_within_groups(df, keys, sum_in_window, sum_in_slices)


def row_number(
    df: DataFrame, keys: Keys, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running_totals(df, keys, order_by, {output_col: lit(1)})


def run_number(
    df: DataFrame,
    keys: Keys,
    order_by: Order,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's runs of consecutive rows with equal ``value_cols``, starting at 1."""
    value = struct(*value_cols)
    return apply_within_groups(
        df,
        keys,
        lambda groups_df: _number_runs(
            groups_df, _window(keys, order_by), value, output_col
        ),
        lambda groups_df: _number_sliced_runs(
            groups_df, keys, order_by, value, output_col
        ),
    )


def dense_rank(
    df: DataFrame, keys: Keys, rank_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a dense rank within each group, ordered by ``rank_cols`` descending with nulls last."""
    order_by = [desc_nulls_last(column) for column in rank_cols]

    def rank_in_window(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumn(
            output_col, F.dense_rank().over(_window(keys, order_by))
        )

    def rank_in_slices(groups_df: DataFrame) -> DataFrame:
        # Salt the sort order with a hash so that a large set of tied rows can span several slices.
        salted_order = [*order_by, xxhash64(*groups_df.columns)]
        ranked_df = _number_sliced_runs(
            groups_df, keys, salted_order, struct(*rank_cols), output_col
        )
        return ranked_df.withColumn(output_col, col(output_col).cast("int"))

    return apply_within_groups(df, keys, rank_in_window, rank_in_slices)


def dense_rank_by_count(
    df: DataFrame, keys: Keys, count_col: str, output_col: str
) -> DataFrame:
    """Add a dense rank within each group, ordered by a count of input rows, descending.

    Only the distinct counts are ranked. Their cardinality is low: k distinct counts require
    k * k / 2 input rows, so a trillion rows yield under 1.5 million. The ranks of a single group
    can therefore be broadcast.
    """
    df = materialize_if_large(df)
    counts_df = df.select(*keys, count_col).distinct()
    ranks_df = counts_df.withColumn(
        output_col, F.dense_rank().over(_window(keys, [desc(count_col)]))
    )
    return lookup_join(
        df, ranks_df if keys else broadcast(ranks_df), [*keys, count_col]
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Keys,
    order_by: Order,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add new window columns that depend on at most ``max_lookback`` preceding rows."""
    group_window_cols = build_columns(_window(keys, order_by))

    def compute_in_slices(groups_df: DataFrame) -> DataFrame:
        slice_window = _window([*keys, _SLICE], order_by)
        boundary_flags = {
            "_head": F.row_number().over(slice_window) <= max_lookback,
            "_tail": lead(_SLICE, max_lookback).over(slice_window).isNull(),
        }
        sliced_df = materialize(
            _slice(groups_df, keys, order_by).withColumns(
                {**build_columns(slice_window), **boundary_flags}
            )
        )
        # Only a slice's head rows need recomputing, and they only look back at head or tail rows.
        recomputed_df = (
            sliced_df.filter("_head OR _tail")
            .withColumns(group_window_cols)
            .filter("_head")
        )
        return (
            sliced_df.filter("NOT _head")
            .unionByName(recomputed_df)
            .drop(_SLICE, *boundary_flags)
        )

    return apply_within_groups(
        df,
        keys,
        lambda groups_df: groups_df.withColumns(group_window_cols),
        compute_in_slices,
    )


def with_group_aggregates(
    df: DataFrame, keys: Keys, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row."""
    df = materialize_if_large(df)
    if fits_one_task(df):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aggregates_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, aggregates_df, keys)


def _number_runs(
    df: DataFrame, window: WindowSpec, value: Column, output_col: str
) -> DataFrame:
    run_starts_df = df.withColumn(
        output_col, ~value.eqNullSafe(lag(value).over(window))
    )
    return run_starts_df.withColumn(
        output_col, count_if(output_col).over(_cumulative_window(window))
    )


def _number_sliced_runs(
    df: DataFrame, keys: Keys, order_by: Order, value: Column, output_col: str
) -> DataFrame:
    slice_window = _window([*keys, _SLICE], order_by)
    cross_slice_window = _window(keys, [_SLICE])
    sliced_df = materialize(
        _number_runs(_slice(df, keys, order_by), slice_window, value, output_col)
    )
    slice_stats_df = sliced_df.groupBy(*keys, _SLICE).agg(
        F.max(output_col).alias("_runs"),
        min_by(value, output_col).alias("_first"),
        max_by(value, output_col).alias("_last"),
    )
    continues_run = col("_first").eqNullSafe(lag("_last").over(cross_slice_window))
    slice_stats_df = slice_stats_df.withColumn(
        "_new_runs", col("_runs") - continues_run.cast("int")
    )
    offset = F.sum("_new_runs").over(_cumulative_window(cross_slice_window)) - col(
        "_runs"
    )
    return _apply_slice_offsets(sliced_df, slice_stats_df, keys, {output_col: offset})


def _window(keys: Keys, order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice(df: DataFrame, keys: Keys, order_by: Order) -> DataFrame:
    """Add slice IDs. Spark recomputes the range bounds for each job, so materialize the result."""
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    # The window's default hash partitioning would put several slices in the same task.
    return sliced_df.repartitionById(shuffle_partitions(df), _SLICE)


def _apply_slice_offsets(
    sliced_df: DataFrame,
    slice_stats_df: DataFrame,
    keys: Keys,
    offsets: Mapping[str, Column],
) -> DataFrame:
    """Add the ``offsets`` from each group's preceding slices to its per-slice values."""
    offset_cols = {name: f"_carried_{name}" for name in offsets}
    offsets_df = slice_stats_df.select(
        *keys,
        _SLICE,
        (F.row_number().over(_window(keys, [_SLICE])) > 1).alias("_crosses"),
        *(offset.alias(offset_cols[name]) for name, offset in offsets.items()),
    )
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one
    # row per shuffle partition.
    offsets_df = broadcast(offsets_df.filter("_crosses").drop("_crosses"))
    totals = {
        name: col(name) + zeroifnull(offset_col)
        for name, offset_col in offset_cols.items()
    }
    joined_df = lookup_join(sliced_df, offsets_df, [*keys, _SLICE])
    return joined_df.withColumns(totals).drop(_SLICE, *offset_cols.values())
