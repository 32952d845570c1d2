"""Tests for source readers and table writes. All malformed input is synthetic."""

import csv
import io
import json
import os
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from matchlake import schemas
from matchlake.frames import create_small_df
from matchlake.operators import cleansing, facts
from matchlake.plans import layers, loads
from matchlake.queries import silver
from matchlake.session import DUPLICATE_JSON_KEY_SETTINGS, session_settings
from matchlake.sources import flat_files, landing, match_feed, season_files
from matchlake.sources.archive import restore_as_folders, restore_files
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.streaming import ingest
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_sorted_tuples,
    run_sql_file,
)

FILE_SCHEMA = "file_name STRING, content STRING"
ROW_SCHEMA = "key STRING, value INT, part BIGINT"


def test_malformed_fields_are_normalized_and_unknown_fields_preserved(lake):
    files = landing.read_files(lake.spark, lake.folder("landing"))
    bronze = season_files.bronze_matches(files, files.drop("content"))
    first, second, _, last = bronze.orderBy("record_id").toArrow().to_pylist()
    assert json.loads(first["extra_fields"]) == {
        "referee": {"name": "R. Quatro", "video": True}
    }
    assert second["goals"] == {"home": "0", "away": "0"}
    assert second["coach"] == last["goals"] == {"home": "", "away": ""}
    assert second["cards"]["away"] == {"yellow": [], "red": []}
    assert second["goals_player"] == {"home": [], "away": []} and second["stats"] == []
    assert (last["competition"], last["season"], last["round_no"]) == (
        "league",
        2024,
        2,
    )


def test_duplicate_json_keys_keep_last_value(spark):
    files = create_small_df(
        spark,
        [("a-2020.json", '{"1": [{}], "1": [{}, {"x": 1, "x": 2}]}')],
        FILE_SCHEMA,
    )
    with session_settings(spark, dict.fromkeys(DUPLICATE_JSON_KEY_SETTINGS, "false")):
        assert to_sorted_tuples(season_files.validate_files(files)) == [
            ("a-2020.json", "OK", 2020, 1, 2, 0)
        ]
        assert spark.conf.get(*DUPLICATE_JSON_KEY_SETTINGS) == "false"


def test_bronze_and_feed_preserve_all_fields_and_numeric_literals(lake):
    match = r"""{"competition": "x", "season": 2026, "round": 1, "attendance": "sold out",
        "clubs": {"home": 2.0, "away": "a \" 1.50, [2.0", "home_id": 7}, "wind": -0,
        "goals": {"home": 2.50, "away": 1E0, "penalties": {"home": 4}},
        "stats": [{"stat": "Distance", "home": 104.20, "away": 99, "unit": "km"}]}"""
    Path(lake.folder("landing"), "league-2024.json").write_text(f'{{"1": [{match}]}}')
    Path(lake.root, "feed.jsonl").write_text(match.replace("\n", ""))
    layers.build_bronze(lake)
    feed = loads.load_feed(
        lake, match_feed.read_lines(lake.spark, f"{lake.root}/*.jsonl")
    )
    for row in (lake.table("matches").read().first(), feed.first()):
        raw_number_hooks = {
            "parse_float": lambda text: [text],
            "parse_int": lambda text: [text],
        }
        assert json.loads(row.match_json, **raw_number_hooks) == json.loads(
            match, **raw_number_hooks
        )
        assert (*row.clubs, *row.goals) == ("2.0", 'a " 1.50, [2.0', "2.50", "1E0")
        assert tuple(row.stats[0]) == ("104.20", "Distance", "99")


@pytest.mark.parametrize("load", [layers.build_bronze, ingest.ingest_new_files])
def test_all_landing_files_are_processed_and_dedup_keeps_latest(lake, load):
    def write_landing_file(name, mtime, *away_goals):
        clubs = {"home": "A", "away": name[0]}
        matches = [
            {"clubs": clubs, "goals": {"home": 1, "away": goals}}
            for goals in away_goals
        ]
        Path(lake.folder("landing"), name).write_text(json.dumps({"1": matches}))
        os.utime(Path(lake.folder("landing"), name), (mtime, mtime))

    Path(lake.folder("landing"), "later copies").mkdir()
    write_landing_file("later copies/league-2024.json", 10**9, 0)
    write_landing_file("league-2024.json", 10**9, 0)
    write_landing_file("league-2024 (1).json", 10**9 + 1, 2)
    write_landing_file("tie-2024 (1).json", 10**9, *[0] * 99)
    write_landing_file("tie-2024 (2).json", 10**9, 4, 3)
    write_landing_file("no matches-2024.json", 10**9)
    write_landing_file("_hidden-2024.json", 10**9, 0)
    Path(lake.folder("landing"), "empty 50%-2024.json").touch()
    load(lake)

    bronze = lake.table("matches").read()
    assert to_sorted_tuples(
        bronze.selectExpr("count(*)", "count(DISTINCT record_id)")
    ) == [(104, 104)]
    deduplicated = cleansing.dedup_matches(facts.fact_match(bronze))
    assert to_sorted_tuples(deduplicated.select("competition", "away_score")) == [
        ("league", 2),
        ("tie", 3),
    ]
    quarantine = lake.side_table("quarantine", "season_files").read().drop("batch")
    expected = [("_hidden-2024.json", "HIDDEN"), ("empty 50%-2024.json", "BAD_JSON")]
    assert to_sorted_tuples(quarantine) == expected


@pytest.mark.parametrize(
    ("restore", "ending"), [(restore_files, ""), (restore_as_folders, "\n")]
)
def test_restore_preserves_special_characters_in_names_and_content(
    spark, tmp_path, restore, ending
):
    names = [
        "a (1).json",
        "../up.json",
        "_x",
        ".x",
        "a:b=c",
        "50%41+é",
        "x.gz",
        "x_",
        "*?",
    ]
    arrived_at = datetime(2003, 4, 5, 6, 7, 8, 9000, timezone.utc)
    files = [(name, arrived_at, f"\ufeff{name}\r\n\x00𝓐\n") for name in names]
    folder = str(tmp_path / "a földer")
    restore(create_small_df(spark, files, schemas.SEASON_FILES), folder)
    expected = [
        (name, timestamp, content + ending) for name, timestamp, content in files
    ]
    assert_same_rows(landing.read_files(spark, folder).drop("address"), expected)


def test_csv_files_round_trip(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        [
            match_no,
            1,
            *(
                "".join(rng.choices("a é\",\\#\t'", k=rng.randrange(5)))
                for _ in range(3)
            ),
        ]
        for match_no in range(2000)
    ]
    rows.append([2000, 1, '"' * 50_000, "x," * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["header"], *rows])
    (tmp_path / "liga-x-2020-goals.csv").write_text(buffer.getvalue(), newline="")
    parsed = flat_files.parse_flat_lines(
        landing.read_numbered_lines(spark, str(tmp_path)), "goals"
    )
    expected = [
        (row[0] + 2, row[0], *(field or None for field in row[2:])) for row in rows
    ]
    assert_same_rows(
        parsed.select("line_no", "match_no", *flat_files.FIELDS["goals"]), expected
    )


def test_every_csv_line_is_loaded_or_quarantined(lake, hostile_dir):
    lines = read_input(lake.spark, hostile_dir, "csv_lines")
    tables = [*loads.load_flat_files(lake, lines).values()]
    tables.append(lake.side_table("quarantine", "csv_lines").read())
    actual = [
        row
        for table in tables
        for row in to_sorted_tuples(table.select("file_name", "line_no"))
    ]
    data_lines = lines.filter("line_no > 1 AND file_name NOT LIKE '%-other.csv'")
    assert_same_rows(actual, data_lines.select("file_name", "line_no"))


def test_loading_one_file_kind_preserves_quarantined_rows_of_other_kinds(lake):
    lines = [
        ("a-2020-matches.csv", 2, '1,1,,,A,B,1,0,Arena "Velha" Sul'),
        ("a-2020-matches.csv", 3, "cut"),
        ("a-2020-goals.csv", 2, '1,1,A,"open,3'),
    ]
    lines = create_small_df(lake.spark, lines, schemas.CSV_LINES)
    matches = loads.load_flat_files(lake, lines, ["matches"])["matches"]
    loads.load_flat_files(lake, lines, ["goals", "cards"])
    assert to_sorted_tuples(matches.select("stadium")) == [('Arena "Velha" Sul',)]
    quarantine = lake.side_table("quarantine", "csv_lines").read()
    assert to_sorted_tuples(quarantine.select("kind", "line_no")) == [
        ("goals", 2),
        ("matches", 3),
    ]


def test_feed_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    for name, mtime, numbers in (
        ("b", 1, range(3)),
        ("a", 2, range(3, 9)),
        ("c", 2, range(9, 999)),
    ):
        (tmp_path / name).write_text("\n".join(map(str, numbers)))
        os.utime(tmp_path / name, (mtime, mtime))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = to_sorted_tuples(
            match_feed.read_lines(spark, str(tmp_path)).drop("landed_at")
        )
    assert lines == [(number + 1, str(number)) for number in range(999)]


def test_jsonl_feed_loads_valid_lines_and_quarantines_invalid_lines(lake):
    record = {
        "competition": "x",
        "season": 2026,
        "round": 1,
        "attendance": 9,
        "leg": [2],
    }
    lines = [json.dumps(record), json.dumps(record | {"round": "1"}), "", "{cut"]
    Path(lake.root, "feed.jsonl").write_text("\n".join(lines))
    loaded = loads.load_feed(
        lake, match_feed.read_lines(lake.spark, f"{lake.root}/*.jsonl")
    )
    assert to_sorted_tuples(loaded.select("attendance", "extra_fields")) == [
        (9, '{"leg":[2]}')
    ]
    rejected = (
        lake.side_table("quarantine", "match_lines").read().select("line", "reason")
    )
    assert_same_rows(rejected, zip(lines[1:], ["BAD_ROUND", "BAD_JSON", "BAD_JSON"]))


def test_feed_upsert_is_order_independent_and_idempotent(lake, hostile_dir):
    loads.seed_results(lake, silver.fact_match(lake.spark, hostile_dir))
    lines = read_input(lake.spark, hostile_dir, "match_lines")
    for batch in (2, 0, 1, 2):
        loads.merge_feed(lake, lines.filter(col("line_id") % 3 == batch))
    expected = run_sql_file(hostile_dir, "match_upsert")
    assert_same_rows(
        loads.current_results_table(lake).read().select(*expected.column_names),
        expected,
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), partition_by="part")
    table.overwrite(
        create_small_df(spark, [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)], ROW_SCHEMA)
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    mtimes_before = get_file_mtimes(f"{table.path}/part=2")
    table.merge(
        create_small_df(spark, [("a", 2, 1), (None, 2, 3)], ROW_SCHEMA), ["key"]
    )
    assert to_sorted_tuples(table.read()) == [
        (None, 2, 3),
        ("a", 2, 1),
        ("b", 1, 1),
        ("c", 1, 2),
    ]
    assert get_file_mtimes(f"{table.path}/part=2") == mtimes_before


def test_merge_recovers_from_interrupted_partition_swap(spark, table, monkeypatch):
    original_write = Table._write

    def fail_after_truncating_partition(self, df):
        if self != table:
            return original_write(self, df)
        self._empty_partition(df, self._folder(1))
        raise OSError("stopped")

    changes = create_small_df(spark, [("a", 2, 1)], ROW_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", fail_after_truncating_partition)
        table.merge(changes, ["key"])
    table.merge(changes, ["key"])
    assert to_sorted_tuples(table.read()) == [("a", 2, 1), ("b", 1, 1), ("c", 1, 2)]


def test_overwrite_with_empty_df_replaces_schema(spark, table):
    assert table.overwrite(create_small_df(spark, [], "other DATE, part BIGINT")) == 0
    assert table.read().dtypes == [("other", "date"), ("part", "bigint")]
    assert table.exists() and table.read().isEmpty()


@pytest.mark.parametrize("before", [None, "part"])
@pytest.mark.parametrize("after", [None, "part"])
def test_failed_overwrite_preserves_existing_rows_and_can_be_retried(
    spark, tmp_path, before, after
):
    old_table, new_table = (
        Table(spark, str(tmp_path), partition_by=column) for column in (before, after)
    )
    old_table.overwrite(create_small_df(spark, [("a", 1, 1), ("c", 1, 9)], ROW_SCHEMA))
    df = spark.range(0, 4, 1, 4).selectExpr("id AS part", "id AS other")
    with pytest.raises(Exception, match="made-up fault"):
        new_table.overwrite(df.filter("assert_true(part < 3, 'made-up fault') IS NULL"))
    assert to_sorted_tuples(old_table.read()) == [("a", 1, 1), ("c", 1, 9)]
    assert new_table.overwrite(df) == 4
    assert_same_rows(new_table.read(), df)
