"""Test incremental marts, the retention purge and backfills using synthetic matches."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake import schemas, storage
from matchlake.__main__ import main
from matchlake.frames import create_small_df
from matchlake.operators.privacy import mask_expired_names
from matchlake.plans import backfills, controls, increments, layers, retention
from matchlake.plans.lake import DIMENSIONS, FACTS, MARTS
from matchlake.queries import builds, silver
from matchlake.scaling.concurrency import map_jobs
from matchlake.streaming.ingest import ingest_new_files
from tests.small_season import pair, scorer
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_sorted_tuples,
    run_sql_file,
)


def write_landing_file(lake, file_name, document):
    Path(lake.folder("landing"), file_name).write_text(json.dumps(document))


def test_incremental_updates_match_full_build_after_failure(
    lake, hostile_dir, monkeypatch
):
    def raise_error(*_):
        raise OSError("stopped")

    bronze_df = silver.bronze(lake.spark, hostile_dir)
    for batch_id in range(3):
        batch_df = bronze_df.filter(f"pmod(record_id, 3) = {batch_id}")
        lake.table("matches").batch(batch_id).overwrite(batch_df)
        if batch_id == 1:
            first_batch_mtimes = get_file_mtimes(lake.table("fact_goal").batch(0).path)
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(storage, "write_text", raise_error)
                increments.update_layers(lake)
        else:
            increments.update_layers(lake)

    def assert_matches_reference(table_name):
        expected = run_sql_file(hostile_dir, table_name)
        assert_same_rows(
            lake.table(table_name).read().select(expected.column_names), expected
        )

    map_jobs(lake.spark, assert_matches_reference, FACTS + DIMENSIONS + MARTS)
    assert first_batch_mtimes.items() <= get_file_mtimes(lake.root).items()


def test_update_reports_change_counts_including_rank_changes(lake):
    ingest_new_files(lake)
    assert ("standings", 4, 4, 0) in to_sorted_tuples(increments.update_layers(lake))
    hat_trick = pair([scorer("Noa", "1'", "2'", "3'")], [])
    match = {
        "clubs": pair("Novo", "Zeta"),
        "goals": pair("3", "0"),
        "goalsPlayer": hat_trick,
    }
    write_landing_file(lake, "league-2024 (1).json", {"3": [match]})
    ingest_new_files(lake)
    assert to_sorted_tuples(increments.update_layers(lake)) == [
        ("cards_by_club", 1, 0, 0),
        ("coach_performance", 1, 0, 0),
        ("goal_minute_histogram", 1, 0, 1),
        ("home_away_performance", 1, 1, 1),
        ("scorer_ranking", 1, 1, 3),
        ("season_goal_trend", 1, 0, 1),
        ("standings", 1, 1, 3),
        ("stat_averages", 1, 0, 0),
    ]


def test_incremental_marts_final_run_matches_full_build(spark, data_root):
    runs_df = builds.incremental_marts(spark, str(data_root / "sf0.001"))
    full_build_rows = to_sorted_tuples(
        run_sql_file(data_root / "sf0.001", "gold_build")
    )
    expected_final_run = [
        (3, name, 0, row_count, total, 0, 0)
        for name, _, row_count, total in full_build_rows
    ]
    assert to_sorted_tuples(runs_df.filter("run_no = 3")) == expected_final_run
    assert to_sorted_tuples(runs_df.groupBy("table_name").sum("inserted")) == [
        (row[0], row[2]) for row in full_build_rows
    ]


@pytest.mark.parametrize("build", [["refresh"], ["ingest", "update"]])
def test_purge_removes_expired_names_from_all_parquet_files(lake, build):
    write_landing_file(lake, "league-2025.json", {"1": [{"coach": pair("Kept", " ")}]})
    for command in (*build, "purge", "purge"):
        assert main([command, "--root", lake.root, "--keep-from", "2025"]) == 0
    files = Path(lake.root).rglob("*.parquet")
    content = repr([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert not any(
        name in content for name in ("Ana", "Bia", "Bruno", "Gil", "A. Um", "B. Dois")
    )
    assert to_sorted_tuples(controls.retention_control_totals(lake)) == [
        ("coach_performance", 4, 3, 1, 4),
        ("dim_player", 3, 3, 0, 3),
        ("fact_card", 3, 3, 0, 2),
        ("fact_goal", 5, 5, 0, 3),
        ("fact_match", 5, 5, 1, 4),
        ("matches", 5, 12, 1, 4),
        ("scorer_ranking", 3, 3, 0, 3),
    ]


def test_masking_changes_only_expired_names(spark, hostile_dir):
    def mask_names(value, is_name=False):
        if isinstance(value, dict):
            name_fields = ("player", "coach")
            return {
                key: mask_names(child, is_name or key in name_fields)
                for key, child in value.items()
            }
        if isinstance(value, list):
            return list(map(mask_names, value))
        return value[0] + "***" if is_name and (value or "").strip(" ") else value

    bronze_df = silver.bronze(spark, hostile_dir)
    rows = bronze_df.toArrow().to_pylist()
    expected = [mask_names(row) if row["season"] < 2024 else row for row in rows]
    assert mask_expired_names(bronze_df, 2024).toArrow().to_pylist() == expected


def test_purge_preserves_unknown_fields_and_masks_names_in_malformed_fields(lake):
    def make_match(coach, scorer_name, carded_player):
        return {
            "coach": {"home": coach, "away": {"name": coach}, "licence": "Pro"},
            "goalsPlayer": pair(
                [{"player": scorer_name, "foot": "left"}, None], scorer_name
            ),
            "cards": pair(
                {"red": [{"player": carded_player, "why": ["foul"]}, {"player": " "}]},
                None,
            ),
            "referee": {"name": 'Zé "Apito"\n', "video": True},
            "price": 2.5,
        }

    text = json.dumps({"1": [make_match("Émile", "😀 Noa", '"Bo"')]}).replace(
        "2.5", "2.50"
    )
    Path(lake.folder("landing"), "league-2010.json").write_text(text)
    assert main(["refresh", "--root", lake.root]) == 0
    unknown_fields = to_sorted_tuples(backfills.recover_unknown_fields(lake))
    retention.purge_names(lake, 2025)

    ((stored_json,),) = to_sorted_tuples(
        lake.table("matches").read().filter("season = 2010").select("match_json")
    )
    assert (
        json.loads(stored_json) == make_match("É***", "😀***", '"***')
        and '"price":2.50' in stored_json
    )
    assert to_sorted_tuples(backfills.recover_unknown_fields(lake)) == unknown_fields


def test_recovers_unknown_fields_at_any_nesting_depth(lake):
    nested_value = "bottom"
    for _ in range(7):
        nested_value = {"d": [nested_value]}
    match = {
        "clubs": {"home": "Novo", "away": {"misshapen": 1}, "home_id": 7},
        "clubs.home": 1.5,
        "Stadium": 'a\n"é"',
        "cards": pair(
            {"red": [{"player": "Noa", "why": ["foul", "foul"]}], "blue": False}, [1]
        ),
        "stats": [{"stat": "Distance", "unit": "km"}, "text", [{"unit": "lost"}]],
        "goalsPlayer": pair([{"gols": [{"misshapen": 1}]}], {"misshapen": 1}),
        "nothing": [None, {}, []],
        "deep": nested_value,
    }
    write_landing_file(lake, "league-2025.json", {"1": [match, match]})
    layers.build_bronze(lake)
    recovered_df = backfills.recover_unknown_fields(lake)
    assert to_sorted_tuples(recovered_df.filter("season = 2024")) == [
        (
            "league-2024.json",
            2024,
            1,
            "Alfa",
            "Beta",
            "referee.name",
            "string",
            "R. Quatro",
        ),
        (
            "league-2024.json",
            2024,
            1,
            "Alfa",
            "Beta",
            "referee.video",
            "boolean",
            "true",
        ),
    ]
    expected_fields = [
        ("Stadium", "string", 'a\n"é"'),
        ("cards.home.blue", "boolean", "false"),
        *[("cards.home.red[].why[]", "string", "foul")] * 2,
        ("clubs.home", "number", "1.5"),
        ("clubs.home_id", "number", "7"),
        ("deep" + ".d[]" * 7, "string", "bottom"),
        ("stats[].unit", "string", "km"),
    ]
    assert Counter(
        row[5:] for row in to_sorted_tuples(recovered_df.filter("season = 2025"))
    ) == Counter(expected_fields * 2)


def test_backfills_only_details_missing_from_bronze(lake):
    lines_by_kind = {
        "matches": [
            "7,1,,,Alfa,Beta,2,1,",
            "5,1,,,Gama,Zeta,0,0,",
            "8,1,,,GAMA, zéta,9,9,",
        ],
        "goals": [
            "7,1,Alfa,Unused,1'",
            "5,1,Gama,Old,1'",
            *["8,1,Zeta,Zé,9'"] * 2,
            "8,1,Who,W,1'",
        ],
        "cards": ["8,1,gama,red,Gil,4,DF,80'", "8,1,Gama,red, ,4,DF,81'"],
        "stats": ["8,1,Gama,12,,55%, ,,"],
    }
    csv_lines = [
        (f"league-2024-{kind}.csv", line_number, line)
        for kind, lines in lines_by_kind.items()
        for line_number, line in enumerate(lines, 2)
    ]
    layers.build_bronze(lake)
    sources_df = backfills.fill_detail_gaps(
        lake, create_small_df(lake.spark, csv_lines, schemas.CSV_LINES)
    )
    assert to_sorted_tuples(sources_df.filter("record_id != 2")) == [
        (0, "cards", "JSON", 1, 2),
        (0, "goals", "JSON", 2, 1),
        (0, "stats", "JSON", 2, 2),
        (1, "cards", "CSV", 1, 0),
        (1, "goals", "CSV", 0, 1),
        (1, "stats", "CSV", 2, 0),
        *((3, kind, "NONE", 0, 0) for kind in ("cards", "goals", "stats")),
    ]
    cards_df = lake.side_table("backfills", "cards").read().filter("source = 'CSV'")
    assert to_sorted_tuples(cards_df) == [
        (1, True, "Gil", "80'", "VERMELHO", "DF", "4", "CSV")
    ]
