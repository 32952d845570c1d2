"""Tests for physical plan properties that affect query scalability."""

import hashlib
import re
from pathlib import Path

import pytest

from matchlake.frames import create_small_df
from matchlake.operators import dimensions, facts, privacy
from matchlake.plans import layers
from matchlake.queries import leagues, matches, monitoring, players, silver
from matchlake.scaling.scratch import materialize
from matchlake.session import session_settings
from matchlake.sources import match_feed, season_files
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.streaming.ingest import ingest_new_files
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def plan_of(spark, data_root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda query: get_executed_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "query", [silver.fact_match, silver.fact_goal, silver.fact_card, silver.fact_stat]
)
def test_fact_query_uses_single_scan_and_no_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (leagues.standings, {"competition", "season", "clubs", "goals"}),
        (leagues.coach_performance, {"season", "clubs", "goals", "coach"}),
        (matches.goal_minute_histogram, {"goals_player"}),
        (matches.stat_averages, {"season", "stats"}),
        (players.top_scorers, {"clubs", "goals_player"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, query, columns):
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(query))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


@pytest.mark.parametrize("query", [leagues.champions, leagues.latest_standings])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(query))


@pytest.mark.parametrize(
    ("reader", "table"),
    [
        (season_files.validate_files, "season_files"),
        (season_files.shape_profile, "season_files"),
        (match_feed.feed_matches, "match_lines"),
        (match_feed.feed_results, "match_lines"),
        (match_feed.rejected_lines, "match_lines"),
    ],
)
def test_json_is_parsed_once(plan_of, reader, table):
    plan = plan_of(lambda spark, data_dir: reader(read_input(spark, data_dir, table)))
    assert plan.count("parseJson") == 1


def test_bronze_build_reads_and_parses_each_file_once(lake, plan_of, monkeypatch):
    plans, original_overwrite = [], Table.overwrite

    def overwrite_spy(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    layers.build_bronze(lake)
    assert [plan.count("content:binary") for plan in plans] == [1, 0]
    assert plans[0].count("parseJson") == 1


@pytest.mark.parametrize(
    ("query", "scans"), [(silver.dim_player, 1), (silver.goals_with_context, 3)]
)
def test_no_redundant_bronze_scans(plan_of, monkeypatch, query, scans):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(dimensions, "materialize", materialize_spy)
    plans.append(plan_of(query))
    assert "".join(plans).count("raw_matches.parquet") == scans


def test_single_pass_player_events_match_facts_without_lambdas(spark, hostile_dir):
    bronze = silver.bronze(spark, hostile_dir)
    events = facts.player_events_from_bronze(bronze)
    expected = facts.player_events(facts.fact_goal(bronze), facts.fact_card(bronze))
    assert_same_rows(events, expected.select(events.columns))
    assert "lambdafunction" not in get_executed_plan(events)


@pytest.mark.parametrize("load", [layers.build_bronze, ingest_new_files])
def test_small_landing_files_are_bin_packed_by_size(lake, load):
    for league in range(400):
        Path(lake.folder("landing"), f"league{league}-2024.json").write_text(
            '{"1": [{}]}'
        )
    with session_settings(lake.spark, {"spark.sql.files.minPartitionNum": "2"}):
        assert load(lake) == {"matches": 404}
    assert len(lake.table("matches").read().inputFiles()) <= 3


def test_filters_do_not_duplicate_normalization_expressions(plan_of):
    translate_count = plan_of(silver.dedup_matches).count("translate(")
    assert plan_of(leagues.clean_standings).count("translate(") == translate_count > 0


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (leagues.champions, "season"),
        (leagues.title_counts, "titles"),
        (monitoring.audit_history, "start_time"),
    ],
)
def test_ordered_reports_sort_descending_with_nulls_last(
    spark, hostile_dir, query, column
):
    values = [row[column] for row in query(spark, hostile_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_salt_is_not_exposed_in_query_plans(spark, capsys):
    # Use a dummy salt that is easy to search for.
    salt = "needle'|salt"
    names = create_small_df(spark, [("a",), (None,)], "name STRING").repartition(1)
    tokens = privacy.pseudonymize_columns(names, "name", salt=salt)
    expected = {hashlib.sha256(f"{salt}|a".encode()).hexdigest(), None}
    assert {row.name for row in tokens.collect()} == expected
    for mode in ("extended", "formatted", "codegen"):
        tokens.explain(mode)
    assert "needle" not in capsys.readouterr().out
