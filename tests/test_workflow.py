"""Test layer builds, the audited workflow, publishing and health checks on the local filesystem."""

import json
import os
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from matchlake import storage
from matchlake.__main__ import main
from matchlake.operators.privacy import SALT_ENV_VAR, MissingSalt
from matchlake.plans import controls, health, layers, loads, publishing, workflow
from matchlake.plans.lake import LAYER_OF, Lake
from matchlake.queries import builds
from matchlake.scaling.scratch import shared_folder
from tests.small_season import SEASON
from tests.support import SALT, get_file_mtimes, to_sorted_tuples, run_sql_file

ALL_DATA_STAGES = tuple(workflow.DATA_STAGES)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lake:
    """Build a lake by running all six tasks on the sample season and a deliberately truncated file."""
    root = tmp_path_factory.mktemp("lake")
    (root / "landing").mkdir()
    (root / "landing" / "league-2024.json").write_text(json.dumps(SEASON))
    (root / "landing" / "league-2025.json").write_text(json.dumps(SEASON)[:-20])
    lake = Lake(spark, str(root))
    for stage in workflow.STAGES:
        workflow.run_task(stage, lake, "built_lake", "run/1", SALT)
    return lake


def read_table_rows(lake, table_name, *columns):
    df = lake.table(table_name).read().drop("_stage", "_processed_date")
    return to_sorted_tuples(df.select(*columns) if columns else df)


def test_standings_mart(built):
    assert [row[2:] for row in read_table_rows(built, "standings")] == [
        (1, "Alfa", 3, 2, 1, 0, 0, 2, 1, 1, 50.0),
        (2, "Gama", 2, 2, 0, 2, 0, 1, 1, 0, 33.33),
        (3, "Zeta", 1, 2, 0, 1, 0, 0, 0, 0, 16.67),
        (4, "Beta", 1, 2, 0, 1, 1, 2, 3, -1, 16.67),
    ]


def test_other_marts(built):
    expected_scorers = [
        (1, "Ana", "Alfa", 2, 1),
        (1, "Bia", "Beta", 2, 2),
        (2, "Gil", "Gama", 1, 1),
    ]
    assert read_table_rows(built, "scorer_ranking") == expected_scorers
    assert read_table_rows(built, "season_goal_trend") == [(2024, 4, 5, 1.67, 2)]
    assert read_table_rows(built, "stat_averages", "mean_value") == [
        (9.5,),
        (21.0,),
        (40.0,),
        (60.0,),
    ]
    assert read_table_rows(built, "cards_by_club") == [
        (2024, "Alfa", 1, 0),
        (2024, "Beta", 1, 1),
    ]
    expected_coaches = [("A. Um", 3, 2), ("B. Dois", 1, 2), ("G. Tres", 1, 1)]
    assert (
        read_table_rows(built, "coach_performance", "coach", "points", "played")
        == expected_coaches
    )
    assert read_table_rows(built, "goal_minute_histogram") == [
        ("0-15", 2),
        ("61-75", 1),
        ("90+", 1),
    ]


@pytest.mark.parametrize("fact", ["fact_goal", "fact_card", "fact_stat"])
def test_event_facts_reference_existing_matches(built, fact):
    assert set(read_table_rows(built, fact, "match_id")) <= set(
        read_table_rows(built, "fact_match", "match_id")
    )


def test_rejected_files_are_quarantined(built):
    quarantine_df = built.side_table("quarantine", "season_files").read()
    assert to_sorted_tuples(quarantine_df) == [("league-2025.json", "BAD_JSON")]


def test_protected_tables_contain_no_plaintext_names_or_keys(built):
    protected_text = repr(
        read_table_rows(built, "protected_players")
        + read_table_rows(built, "protected_matches")
    )
    sensitive_rows = read_table_rows(built, "dim_player") + read_table_rows(
        built, "fact_match", "match_id", "away_coach"
    )
    assert not [
        value
        for row in sensitive_rows
        for value in row
        if value and value in protected_text
    ]
    processed_dates_df = built.table("dim_player").read().select("_processed_date")
    assert read_table_rows(
        built, "protected_players", "source_processed_at"
    ) == to_sorted_tuples(processed_dates_df)


def test_audit_records_report_stored_row_counts(built):
    audit_df = workflow.read_audit_records(built, "run/1").select(
        "seq", "stage", "records_processed"
    )
    expected = [
        (1, "BRONZE", 4),
        (2, "SILVER", 27),
        (3, "GOLD", 28),
        (4, "SECURITY", 8),
    ]
    assert to_sorted_tuples(audit_df) == expected


def test_publishing_is_idempotent(built):
    workflow.run_task("register", built, "built_lake", "run/1")
    schema = built.schema("built_lake")
    for name, layer in LAYER_OF.items():
        published_df = schema.read(f"{layer}_{name}")
        source_df = built.table(name).read()
        assert sorted(map(repr, published_df.collect())) == sorted(
            map(repr, source_df.collect())
        )
    assert schema.read("run_audit").count() == 4


def test_publishing_handles_relative_root_and_missing_catalog_entries(lake):
    lake = replace(lake, root=os.path.relpath(lake.root) + "/it's here")
    lake.table("dim_club").overwrite(lake.spark.range(3))
    for _ in range(2):
        schema = lake.schema(f"s_{uuid.uuid4().hex}")
        schema = replace(schema, location=lake.folder("catalog"))
        publishing.publish_tables(lake, schema)
        assert schema.read("silver_dim_club").count() == 3
    assert Path(lake.folder("catalog"), "silver_dim_club").is_dir()


def test_resumed_run_skips_completed_stages_and_preserves_audit_records(lake):
    with pytest.raises(MissingSalt):
        workflow.refresh(lake, "run", ALL_DATA_STAGES, salt="")
    assert not Path(lake.folder("security")).exists()
    mtimes_before = get_file_mtimes(lake.root)

    records = workflow.refresh(lake, "run", ALL_DATA_STAGES, SALT).collect()
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    assert [record.status for record in records] == ["SUCCESS"] * 3 + [
        "FAILED",
        "SUCCESS",
    ]
    assert (
        records[3].message.startswith("MissingSalt: ")
        and records[3].records_processed is None
    )


@pytest.mark.parametrize("options", [{}, {"format": "orc", "by_season": True}])
def test_second_refresh_overwrites_existing_rows(lake, options):
    lake = replace(lake, **options)
    runs = [workflow.refresh(lake).collect() for _ in range(2)]
    assert [[record.records_processed for record in run] for run in runs] == [
        [4, 27, 28]
    ] * 2
    assert runs[0][0].execution_id != runs[1][0].execution_id
    assert lake.table("fact_goal").read().count() == 5


def test_failed_stage_blocks_downstream_stages(spark, tmp_path):
    lake_without_landing = Lake(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        workflow.refresh(lake_without_landing, "run")
    for stage in workflow.STAGES[1:]:
        with pytest.raises(workflow.UpstreamStageError):
            workflow.run_task(stage, lake_without_landing, "unused", "run", SALT)
    assert to_sorted_tuples(
        lake_without_landing.audit.read().select("stage", "status")
    ) == [("BRONZE", "FAILED")]


@pytest.mark.parametrize(
    ("stage", "step", "error"),
    [
        ("silver", "layers.build_silver", KeyboardInterrupt),
        ("register", "publish_tables", OSError),
    ],
)
def test_failure_without_audit_record_blocks_next_stage(
    lake, monkeypatch, stage, step, error
):
    def raise_error(*_):
        raise error

    for layer in ("bronze", "silver", "gold", "protected"):
        monkeypatch.setattr(layers, f"build_{layer}", lambda *_: {})
    monkeypatch.setattr(f"matchlake.plans.workflow.{step}", raise_error)
    with pytest.raises(error):
        for current_stage in workflow.STAGES:
            workflow.run_task(current_stage, lake, "unused", "run")
    assert lake.audit.read().filter("status = 'FAILED'").isEmpty()
    with pytest.raises(workflow.UpstreamStageError, match=stage):
        workflow.run_task(
            workflow.STAGES[workflow.STAGES.index(stage) + 1], lake, "unused", "run"
        )


def test_build_cleans_up_scratch_tables(lake, at_scale):
    layers.build_bronze(lake)
    layers.build_silver(lake, ["fact_match"])
    entries_before = storage.list_entries(lake.spark, shared_folder(lake.spark))
    layers.build_gold(lake, ["standings"])
    assert storage.list_entries(lake.spark, shared_folder(lake.spark)) == entries_before


def test_long_error_messages_are_truncated(lake):
    def failing_task():
        raise KeyError("x" * 5000)

    with pytest.raises(KeyError):
        lake.audit.run_task(failing_task, "run", "GOLD", "task")
    assert len(lake.audit.read().first().message) == 2000


def test_rejects_unknown_stages_and_unsafe_identifiers(lake):
    with pytest.raises(ValueError, match="Unknown stage"):
        workflow.run_task("platinum", lake, "fine", "run")
    for name in ("a; DROP SCHEMA b", "1st", "a`b", "a.b.c", "a\n", ""):
        with pytest.raises(ValueError, match="Catalog names"):
            lake.schema(name)
        with pytest.raises(ValueError, match="Catalog names"):
            lake.schema("fine").publish(name, lake.spark.range(1))


def test_missing_audit_log_reads_as_empty_and_is_not_published(lake):
    schema = lake.schema(f"s_{uuid.uuid4().hex}")
    assert lake.audit.read().isEmpty() and len(lake.audit.read().columns) == 11
    assert to_sorted_tuples(publishing.publish_audit(lake.audit, schema)) == [
        ("run_audit", "SKIPPED", None)
    ]
    assert not lake.spark.catalog.databaseExists(schema.name)


def test_health_check_distinguishes_missing_from_corrupt_and_is_read_only(lake):
    layers.build_bronze(lake)
    lake.table("dim_club").overwrite(lake.spark.range(0))
    corrupt_table_path = Path(lake.table("dim_stadium").path)
    corrupt_table_path.mkdir()
    (corrupt_table_path / "part-0.parquet").write_text(
        "made up for the test: not Parquet"
    )
    mtimes_before = get_file_mtimes(lake.root)

    health_by_table = {
        row.table_name: row[2:] for row in health.check_table_health(lake).collect()
    }
    assert health_by_table["matches"] == ("OK", 4, None) and health_by_table[
        "dim_club"
    ] == ("OK", 0, None)
    assert health_by_table["standings"] == ("NAO_ENCONTRADA", 0, None)
    assert (
        health_by_table["dim_stadium"][:2] == ("ERRO", 0)
        and health_by_table["dim_stadium"][2]
    )
    assert len(health_by_table) == 16 and get_file_mtimes(lake.root) == mtimes_before


def test_refresh_seasons_overwrites_only_selected_partitions(lake):
    lake = replace(lake, by_season=True)

    def ingest_seasons(match_counts_by_season):
        for season, count in match_counts_by_season.items():
            document = json.dumps({"1": SEASON["1"][:1] * count})
            Path(lake.folder("landing"), f"league-{season}.json").write_text(document)
        layers.build_bronze(lake)

    ingest_seasons({2022: 1, 2023: 1, 2024: 1})
    layers.build_silver(lake)
    unselected_mtimes = get_file_mtimes(f"{lake.table('fact_goal').path}/season=2022")
    ingest_seasons({2022: 5, 2023: 0, 2024: 2, 2025: 3})
    for _ in range(2):
        layers.refresh_seasons(lake, [2023, 2024, 2025])
        season_counts_df = lake.table("fact_match").read().groupBy("season").count()
        assert to_sorted_tuples(season_counts_df) == [(2022, 1), (2024, 2), (2025, 3)]
    assert (
        unselected_mtimes
        and unselected_mtimes.items() <= get_file_mtimes(lake.root).items()
    )


def test_command_line(lake, capsys, monkeypatch):
    monkeypatch.delenv(SALT_ENV_VAR, raising=False)
    assert main(["health-check", "--root", lake.root]) == 1
    assert main(["refresh", "--root", lake.root, "--execution-id", "nightly"]) == 0
    assert main(["health-check", "--root", lake.root]) == 0
    capsys.readouterr()
    assert main(["history", "--root", lake.root]) == 0
    assert capsys.readouterr().out.count("nightly") == 3
    assert main(["dashboard", "--root", lake.root]) == 0
    with pytest.raises(MissingSalt):
        main(["security", "--root", lake.root])


def test_command_line_loads(lake):
    correction = SEASON["1"][0] | {"goals": {"home": "7", "away": "1"}}
    correction |= {"competition": "league", "season": 2024, "round": 1}
    inbox_files = {
        "feed_inbox/a.jsonl": json.dumps(correction),
        "csv_inbox/x-2026-matches.csv": "header\n1,1,1/5/26,,A,B,1,0,\n",
    }
    for relative_path, text in inbox_files.items():
        Path(lake.root, relative_path).parent.mkdir()
        Path(lake.root, relative_path).write_text(text)
    for command in ("load-feed", "load-csv", "ingest", "silver", "merge-feed"):
        assert main([command, "--root", lake.root, "--execution-id", "run"]) == 0
    updated_df = loads.current_results_table(lake).read().filter("action = 'UPDATED'")
    assert to_sorted_tuples(updated_df.select("home", "home_score")) == [("Alfa", 7)]
    assert [
        lake.side_table(name, "matches").read().count() for name in ("feed", "flat")
    ] == [1, 1]
    with pytest.raises(ValueError, match="without partitions"):
        main(["seasons", "--root", lake.root, "--by-season", "--seasons", "2024"])


def test_reconciliation_detects_stale_mart(lake):
    workflow.refresh(lake)
    assert main(["reconcile", "--root", lake.root]) == 0
    lake.table("scorer_ranking").overwrite(lake.spark.sql("SELECT 4L AS goals"))
    failures_df = controls.reconcile_layers(lake).filter("NOT passed")
    assert to_sorted_tuples(failures_df) == [("scorer_goals", 5, 4, False)]


def test_restarted_refresh_matches_uninterrupted_run(spark, data_root, salt):
    data_dir = data_root / "sf0.001"
    published_tables = to_sorted_tuples(run_sql_file(data_dir, "staged_workflow"))
    protected_row_count = sum(
        row_count
        for name, row_count, _ in published_tables
        if name.startswith("security_")
    )
    assert to_sorted_tuples(
        builds.refresh_restart(spark, str(data_dir)).drop("message")
    ) == [
        *to_sorted_tuples(run_sql_file(data_dir, "full_refresh")),
        (4, "SECURITY", "FAILED", None),
        (5, "SECURITY", "SUCCESS", protected_row_count),
    ]
