"""Full and incremental load queries for each source, each run in a temporary lake."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from matchlake.plans import backfills, layers, loads
from matchlake.queries.scratch_lakes import (
    create_empty_lake,
    create_lake_from_bronze,
    create_lake_from_season_files,
)
from matchlake.queries.silver import fact_match
from matchlake.schemas import MATCH_KEY
from matchlake.sources import flat_files, match_feed
from matchlake.sources.archive import restore_files, restore_json_lines
from matchlake.sources.inputs import read_input
from matchlake.streaming.ingest import ingest_new_files, read_ingested


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files into Bronze and return each match with its source file."""
    lake = create_lake_from_season_files(spark, data_dir)
    layers.build_bronze(lake)
    return _flatten_matches(lake.table("matches").read(), "source_file", "stadium")


def match_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match feed from JSON Lines files and return the flattened matches."""
    lake = create_empty_lake(spark)
    landing_dir = lake.folder("feed_inbox")
    restore_json_lines(read_input(spark, data_dir, "match_lines"), landing_dir)
    matches_df = loads.load_feed(lake, match_feed.read_envelopes(spark, landing_dir))
    return _flatten_matches(matches_df, "line_id", "attendance")


def csv_matches_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match CSV files and return the typed table."""
    lines_df = read_input(spark, data_dir, "csv_lines")
    tables = loads.load_flat_files(create_empty_lake(spark), lines_df, ["matches"])
    return tables["matches"].drop("ingested_at")


def csv_details_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files and count the goals, cards and statistics per match."""
    tables = loads.load_flat_files(
        create_empty_lake(spark), read_input(spark, data_dir, "csv_lines")
    )
    return flat_files.details_per_match(**tables)


def unknown_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files into Bronze and recover the fields missing from the Silver schema."""
    lake = create_lake_from_season_files(spark, data_dir)
    layers.build_bronze(lake)
    return backfills.recover_unknown_fields(lake)


def detail_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill goals, cards and statistics from the CSV files and return each match's sources."""
    lines_df = read_input(spark, data_dir, "csv_lines")
    return backfills.fill_detail_gaps(
        create_lake_from_bronze(spark, data_dir), lines_df
    )


def match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current results table, upsert the match feed, and return the merged table."""
    lake = create_empty_lake(spark)
    loads.seed_results(lake, fact_match(spark, data_dir))
    loads.merge_feed(lake, read_input(spark, data_dir, "match_lines"))
    merged_df = loads.current_results_table(lake).read()
    return merged_df.select(
        *MATCH_KEY, "home_score", "away_score", "action", "source_id", "as_of"
    )


def partitioned_refresh(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int] = (2024, 2025),
    as_of: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Refresh the given season partitions of ``fact_match`` and summarize every season.

    The table is first built as a snapshot at ``as_of``.
    """
    lake = create_lake_from_bronze(spark, data_dir, by_season=True)
    layers.build_facts_as_of(lake, as_of, ["fact_match"])
    layers.refresh_seasons(lake, seasons, ["fact_match"])
    fact_match_df = lake.table("fact_match").read()
    return fact_match_df.groupBy("season").agg(
        count("*").alias("matches"),
        expr("nvl(sum(bigint(home_score) + away_score), 0) AS goals"),
        F.max("ingested_at").alias("last_ingested_at"),
        col("season").isin(list(seasons)).alias("refreshed"),
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    arrival_cutoff: datetime = datetime(2023, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Ingest files in two runs, split at ``arrival_cutoff``, and report which run loaded each.

    A third run finds no new files and must be a no-op.
    """
    lake = create_empty_lake(spark)
    files_df = read_input(spark, data_dir, "season_files")
    is_before_cutoff = col("arrived_at") < arrival_cutoff

    restore_files(files_df.filter(is_before_cutoff), lake.folder("landing"))
    ingest_new_files(lake)
    first_run_batches = lake.table("matches").batches()
    restore_files(files_df.filter(~is_before_cutoff), lake.folder("landing"))
    ingest_new_files(lake)
    ingest_new_files(lake)

    grouped_by_file = read_ingested(lake).groupBy(
        "source_file", "competition", "season"
    )
    return grouped_by_file.agg(
        count("*").alias("matches"),
        count_distinct("round_no").alias("rounds"),
        F.max(when(col("batch").isin(first_run_batches), 1).otherwise(2)).alias(
            "run_no"
        ),
    )


def _flatten_matches(matches: DataFrame, source_col: str, detail_col: str) -> DataFrame:
    """Flatten nested matches, with ``source_col`` first and ``detail_col`` last."""
    return matches.selectExpr(
        source_col,
        "competition",
        "season",
        "round_no",
        "clubs.*",
        "goals.home AS home_goals",
        "goals.away AS away_goals",
        "date_text",
        "size(stats) AS stat_entries",
        detail_col,
    )
