"""Tests for shuffle volume, buffering and storage size, using synthetic names and matches."""

import time

import pyarrow as pa

from matchlake import schemas
from matchlake.frames import create_small_df
from matchlake.operators import dimensions, gap_fill, history, scoring, spellings
from matchlake.plans import increments
from matchlake.queries import silver
from matchlake.scaling.scratch import materialize
from matchlake.session import session_settings, shared_settings
from matchlake.sources.flat_files import parse_flat_lines
from matchlake.sources.tables import Table
from matchlake.streaming.ingest import ingest_new_files
from tests.support import to_sorted_tuples, get_shuffle_metrics


def test_scoped_typo_detection_shuffles_names_once(spark):
    names_df = spark.range(500).selectExpr(
        "id % 5 AS club",
        """CASE id WHEN 0 THEN 'JOAO CARVALHO' WHEN 5 THEN 'JOAO CARVLHO' WHEN 1 THEN 'JOAO CARVALH'
           ELSE upper(md5(string(id))) END AS folded""",
    )
    edges_df = spellings.find_typo_edges(names_df, ["club"]).filter("a != b")
    assert sum(get_shuffle_metrics(edges_df)) < 2 * 500
    assert to_sorted_tuples(edges_df) == [("JOAO CARVALHO", "JOAO CARVLHO")]


def test_finds_typos_in_skewed_and_non_skewed_scopes(spark, at_scale):
    names_df = spark.range(40).selectExpr(
        "id < 2 AS club", "concat(upper(md5(string(id div 2))), id % 2) AS folded"
    )
    assert (
        spellings.find_typo_edges(names_df, ["club"])
        .filter("a != b")
        .distinct()
        .count()
        == 20
    )


def test_overwrite_starts_writing_before_input_is_exhausted(spark, tmp_path):
    def generate_batches(_):
        for _ in range(20):
            yield pa.record_batch({"open_files": pa.array([0] * 20_000, pa.int64())})
        deadline = time.monotonic() + 10
        while (
            not (files := list(tmp_path.rglob("*.parquet")))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        yield pa.record_batch({"open_files": [len(files)]})

    table = Table(spark, str(tmp_path / "table"))
    table.overwrite(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_batches, "open_files BIGINT"
        )
    )
    assert to_sorted_tuples(table.read().selectExpr("count(*)", "max(open_files)")) == [
        (400_001, 1)
    ]


def test_shared_settings_apply_until_last_context_exits(spark):
    config_key = "spark.matchlake.example"
    first, second = (shared_settings(spark, {config_key: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "on"
    assert spark.conf.get(config_key, None) is None


def test_initial_load_skips_join_with_existing_goals(lake, monkeypatch):
    plans, original_overwrite = {}, Table.overwrite

    def spy_overwrite(table, df):
        plans[table.path] = df._jdf.queryExecution().optimizedPlan().toString()
        return original_overwrite(table, df)

    ingest_new_files(lake)
    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    increments.update_layers(lake)
    assert "Join" not in plans[lake.side_table("totals", "scorer_ranking").path]


def test_scorer_counts_aggregate_each_season_after_one_shuffle(spark, at_scale):
    goals_df = spark.range(600).selectExpr(
        "2024L AS season",
        "md5(string(id div 2)) AS match_id",
        "'Ana' AS player",
        "'Alfa' AS club",
    )
    counts_df = scoring.scorer_counts(materialize(goals_df))
    assert get_shuffle_metrics(counts_df)[0] == 1
    assert to_sorted_tuples(counts_df) == [("Ana", "Alfa", 600, 300)]


def test_hash_keys_are_compressed_on_disk(spark, tmp_path):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS match_id"
    )
    Table(spark, str(tmp_path / "table")).overwrite(keys_df)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 24 * 20_000
    )


def test_backfill_does_not_shuffle_exploded_details(spark, hostile_dir, at_scale):
    bronze_df = silver.bronze(spark, hostile_dir)
    lines_df = create_small_df(spark, [], schemas.CSV_LINES)
    matches_df = gap_fill.join_flat_matches(
        bronze_df, parse_flat_lines(lines_df, "matches")
    )
    details_df = gap_fill.backfill_details(
        "stats", matches_df, bronze_df, parse_flat_lines(lines_df, "stats")
    )
    assert (
        max(get_shuffle_metrics(details_df)) <= bronze_df.count() < details_df.count()
    )


def test_enrich_goals_does_not_shuffle_match_columns_per_goal(spark, at_scale):
    matches_df = spark.range(10).selectExpr(
        "md5(string(id)) AS match_id",
        "id AS record_id",
        "timestamp_seconds(id) AS ingested_at",
        "inline(array(('Alfa', 'Beta', 100, 0))) AS (home, away, home_score, away_score)",
        "'A. Um' AS home_coach",
        "'B. Dois' AS away_coach",
        "repeat(string(id), 1500) AS stadium",
    )
    goals_df = spark.range(1000).selectExpr(
        "md5(string(id % 10)) AS match_id",
        "id % 10 AS record_id",
        "true AS is_home",
        "string(id % 90) AS minute_text",
        "concat('Ana ', id % 7) AS player",
        "if(id % 2 = 0, 'Alfa', 'ALFA ') AS club",
    )
    dimension_dfs = (
        dimensions.dim_club(matches_df),
        dimensions.dim_stadium(matches_df),
    )
    enriched_df = dimensions.enrich_goals(
        goals_df,
        matches_df,
        dimensions.build_player_dimension(goals_df),
        *dimension_dfs,
    )
    assert sum(get_shuffle_metrics(enriched_df, "dataSize")) < 1000 * 1500
    assert (
        enriched_df.filter(
            "club = 'Alfa' AND stadium = repeat(record_id, 1500)"
        ).count()
        == 1000
    )


def test_club_streaks_partition_count_scales_with_input_size(spark):
    def count_partitions(num_matches):
        matches_df = spark.range(num_matches, numPartitions=1).selectExpr(
            "id AS record_id",
            "date_from_unix_date(int(id div 1000)) AS match_date",
            "string(id % 500) AS home",
            "string((id + 1) % 500) AS away",
            "int(id % 3) AS home_score",
            "1 AS away_score",
        )
        return history.club_streaks(materialize(matches_df)).rdd.getNumPartitions()

    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.matchlake.partBytes": "10000"}):
        assert count_partitions(12_000 * cores) > 3 * count_partitions(3_000 * cores)
