"""Incremental updates of Silver and Gold from batches appended to Bronze.

Each new Bronze batch adds a batch to every fact table and any new members to the dimensions.
Each mart is backed by running totals: only new facts are aggregated into them, and the mart's
ratios and ranks are recomputed from the result. The totals record the last batch they include, and
the lake's checkpoint is written last, so an interrupted run is safe to retry.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from matchlake import storage
from matchlake.frames import create_small_df
from matchlake.operators import discipline, results, scoring, statistics
from matchlake.operators.facts import club_results
from matchlake.plans import layers
from matchlake.plans.lake import DIMENSIONS, FACTS, MARTS, Lake
from matchlake.scaling.concurrency import map_jobs
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import scratch_scope
from matchlake.schemas import LEAGUE

_NO_BATCH = -1
_REPORT_SCHEMA = (
    "table_name STRING, new_deliveries BIGINT, inserted BIGINT, updated BIGINT"
)


class _MartSpec(NamedTuple):
    """Definition of a mart's incremental aggregation.

    ``count`` takes the new and previously processed facts and returns incremental totals grouped
    by ``key`` and ``detail``. ``finish`` derives the mart from the running totals.
    """

    key: Sequence[str]
    count: Callable[[DataFrame, DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df
    detail: Sequence[str] = ()


_MART_SPECS = {
    "standings": _MartSpec(
        (*LEAGUE, "club"),
        lambda new_df, _: results.aggregate_counts(
            club_results(new_df), *LEAGUE, "club"
        ),
        lambda totals_df: results.league_tables(results.with_points_metrics(totals_df)),
    ),
    "home_away_performance": _MartSpec(
        ("season", "club", "side"),
        lambda new_df, _: results.aggregate_counts(
            club_results(new_df), "season", "club", "side"
        ),
        results.performance,
    ),
    "scorer_ranking": _MartSpec(
        ("player", "club"),
        lambda new_df, prior_df: scoring.scorer_counts(
            new_df, _filter_to_affected_matches(prior_df, new_df)
        ),
        scoring.ranked_scorers,
    ),
    "season_goal_trend": _MartSpec(
        ("season",), lambda new_df, _: scoring.season_counts(new_df), scoring.goal_trend
    ),
    "stat_averages": _MartSpec(
        ("season", "stat", "side"),
        lambda new_df, _: statistics.count_stat_texts(new_df),
        statistics.averages_of,
        ("is_home", "text"),
    ),
    "cards_by_club": _MartSpec(
        ("season", "club"), lambda new_df, _: discipline.cards_by_club(new_df)
    ),
    "coach_performance": _MartSpec(
        ("season", "club", "coach"),
        lambda new_df, _: results.coach_counts(new_df),
        results.performance,
    ),
    "goal_minute_histogram": _MartSpec(
        ("bucket",), lambda new_df, _: scoring.goal_minute_histogram(new_df)
    ),
}


def update_layers(lake: Lake, start_over: bool = False) -> DataFrame:
    """Process new Bronze batches and return the inserted and updated row counts for each mart.

    ``start_over`` reprocesses all batches, which is required after modifying Bronze rows in place.
    """
    for table in map(lake.table, ("matches", *FACTS)):
        if table.exists() and not table.batches():
            raise ValueError(
                f"{table.path} was built by a full refresh and cannot be added to."
            )
    checkpoint_path = f"{lake.table(FACTS[0]).path}/_last_batch"
    checkpoint = None if start_over else storage.read_text(lake.spark, checkpoint_path)
    watermark = int(checkpoint or _NO_BATCH)
    batch_ids = [
        batch_id for batch_id in lake.table("matches").batches() if batch_id > watermark
    ]
    if not batch_ids:
        return create_small_df(
            lake.spark, [(name, 0, 0, 0) for name in MARTS], _REPORT_SCHEMA
        )

    delivery_count = _append_facts(lake, batch_ids)
    fact_dfs = layers.read_tables(lake, FACTS)
    map_jobs(
        lake.spark,
        lambda name: _update_dimension(lake, name, fact_dfs, watermark),
        DIMENSIONS,
    )
    latest_batch = batch_ids[-1]
    changes = map_jobs(
        lake.spark,
        lambda name: _update_mart(lake, name, fact_dfs, watermark, latest_batch),
        MARTS,
    )
    storage.write_text(lake.spark, checkpoint_path, str(latest_batch))
    return create_small_df(
        lake.spark,
        [(name, delivery_count, *changes[name]) for name in MARTS],
        _REPORT_SCHEMA,
    )


def _append_facts(lake: Lake, batch_ids: Sequence[int]) -> int:
    def write_fact_batch(fact_batch: tuple[str, int]) -> int:
        name, batch_id = fact_batch
        fact_df = layers.derived(name, [lake.table("matches").batch(batch_id).read()])
        return lake.table(name).batch(batch_id).overwrite(fact_df)

    row_counts = map_jobs(lake.spark, write_fact_batch, product(FACTS, batch_ids))
    return sum(row_counts["fact_match", batch_id] for batch_id in batch_ids)


def _update_dimension(
    lake: Lake, name: str, fact_dfs: dict[str, DataFrame], watermark: int
) -> None:
    table, (operator, *sources) = lake.table(name), layers.RECIPES[name]
    dim_df = operator(
        *(fact_dfs[source].filter(col("batch") > watermark) for source in sources)
    )
    if watermark == _NO_BATCH:
        table.overwrite(layers.with_audit_columns(name, dim_df))
    else:
        table.append(
            layers.with_audit_columns(
                name, lookup_join(dim_df, table.read(), dim_df.columns, "left_anti")
            )
        )


@scratch_scope()
def _update_mart(
    lake: Lake,
    name: str,
    fact_dfs: dict[str, DataFrame],
    watermark: int,
    latest_batch: int,
) -> list[int]:
    spec, table = _MART_SPECS[name], lake.table(name)
    mart_df = spec.finish(
        _update_running_totals(
            lake, name, fact_dfs[layers.RECIPES[name][1]], watermark, latest_batch
        )
    )
    existing_df = table.read() if table.exists() else mart_df.limit(0)
    old_values_df = existing_df.select(*spec.key, struct(*mart_df.columns).alias("old"))
    change_metrics = Observation()
    compared_df = lookup_join(mart_df, old_values_df, spec.key).observe(
        change_metrics,
        count_if(isnull("old")).alias("inserted"),
        count_if(col("old") != struct(*mart_df.columns)).alias("updated"),
    )
    table.overwrite(layers.with_audit_columns(name, compared_df.drop("old")))
    return [change_metrics.get["inserted"], change_metrics.get["updated"]]


def _update_running_totals(
    lake: Lake, name: str, fact_df: DataFrame, watermark: int, latest_batch: int
) -> DataFrame:
    """Write and return a mart's running totals through ``latest_batch``."""
    spec = _MART_SPECS[name]
    table = lake.side_table("totals", name)
    is_incremental = watermark != _NO_BATCH
    if is_incremental and (watermark_row := table.read().select("last_batch").first()):
        watermark = watermark_row.last_batch
    prior_df = (
        fact_df.filter(col("batch") <= watermark)
        if is_incremental
        else fact_df.limit(0)
    )
    totals_df = spec.count(fact_df.filter(col("batch") > watermark), prior_df)
    if is_incremental:
        group_keys = [
            column
            for column in totals_df.columns
            if column in (*spec.key, *spec.detail)
        ]
        sum_exprs = [
            F.sum(column).alias(column)
            for column in totals_df.columns
            if column not in group_keys
        ]
        totals_df = (
            totals_df.unionByName(table.read().drop("last_batch"))
            .groupBy(*group_keys)
            .agg(*sum_exprs)
        )
    table.overwrite(totals_df.withColumn("last_batch", lit(latest_batch)))
    return table.read(totals_df.schema)


def _filter_to_affected_matches(prior_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return prior_df.join(
        new_df.select("season", "match_id"), ["season", "match_id"], "left_semi"
    )
