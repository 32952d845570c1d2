"""Check reports against hand-computed rows for five synthetic match records and related inputs."""

import hashlib
from datetime import date, datetime, timedelta, timezone

import pytest

from matchlake.labels import AWAY, HOME
from matchlake.operators.privacy import SALT_ENV_VAR
from matchlake.queries import (
    leagues,
    live,
    matches,
    monitoring,
    players,
    protected,
    silver,
)
from matchlake.scaling.concurrency import map_jobs
from tests.hostile import write_tables
from tests.small_season import card, pair, scorer, stat
from tests.support import SALT, assert_same_rows

N = None


def timestamp_at(seconds):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def iso_timestamp_at(seconds):
    return timestamp_at(seconds).isoformat().removesuffix("+00:00")


def hash_club(club):
    return hashlib.sha256(f"{SALT}|{club}".encode()).hexdigest()


def delivery(record_id, season, round_no, date_text, clubs, goals, **details):
    return details | {
        "record_id": record_id,
        "competition": "liga",
        "season": season,
        "round_no": round_no,
        "date_text": date_text,
        "clubs": pair(*clubs),
        "goals": pair(*goals),
        "source_file": "made-up.json",
        "ingested_at": timestamp_at(record_id),
    }


def make_event(
    event_id, fixture_id, season, round_no, clubs, event_type, delay_seconds
):
    return pair(*clubs) | {
        "event_id": event_id,
        "fixture_id": fixture_id,
        "competition": "liga",
        "season": season,
        "round_no": round_no,
        "side": "home",
        "event_type": event_type,
        "event_time": None if delay_seconds is None else timestamp_at(-delay_seconds),
        "received_at": timestamp_at(0),
    }


def make_log_record(
    execution_id, start_offset, end_offset, log_offset, records_processed
):
    return {
        "execution_id": execution_id,
        "stage": "GOLD",
        "task_name": "t",
        "target_path": "x",
        "start_time": iso_timestamp_at(start_offset),
        "end_time": iso_timestamp_at(end_offset),
        "log_time": iso_timestamp_at(log_offset),
        "status": "SUCCESS" if records_processed else "FAILED",
        "records_processed": records_processed,
    }


DELIVERIES = [
    delivery(
        *(1, 2023, 1, "01/05/23", "AB", "20"),
        stadium="Arena",
        coach=pair("Um", "Dois"),
        formation=pair("4-4-2", "4-3-3"),
        goals_player=pair([scorer("Ana", "1'", "2'")], []),
        cards=pair(None, {"yellow": [card("Bia", "9'")]}),
        stats=[stat("Shots", "10", "4"), stat("Possession", "60%", "40%")],
    ),
    delivery(
        *(2, 2023, 2, "8/5/2023", "BC", "11"),
        stadium="arena ",
        coach=pair("Dois", " "),
        formation=pair("4-3-3", "4-4-2"),
        goals_player=pair([scorer("Bia", "3'")], [scorer(" ", "4'")]),
        cards=pair(None, {"red": [card("Caio", "9'")]}),
        stats=[stat("Shots", "6", "")],
    ),
    delivery(
        *(3, 2023, 3, " 15/05/99", "CA", ("W.O.", "1")),
        coach=pair(None, "Um"),
        formation=pair(None, "3-5-2"),
        stats=[stat("Shots", "", " ")],
    ),
    delivery(
        *(4, 2024, 1, "01/05/24", "BA", "01"),
        stadium="Arena",
        coach=pair("Dois", "Um"),
        formation=pair("4-3-3", "4-4-2"),
        goals_player=pair([], [scorer("Bia", "5'")]),
        stats=[stat("Shots", "5,5", "8")],
    ),
    delivery(
        *(5, 2024, 1, "01/05/24", "BA", "11"),
        stadium=" ",
        coach=pair("Dois", "Novo"),
        goals_player=pair([], [scorer("ana ", "6'", "7'")]),
    ),
]
CSV_LINES = ["1,1,,,a,B,9,9,", "1,1,,,Á,b,2,0,", "2,2,,,B,C,1,2,", "3,9,,,A,C,0,0,"]
TABLES = {
    "raw_matches": DELIVERIES,
    "match_events": [
        *[make_event(1, 1, 2023, 1, "AB", "goal", 5)] * 2,
        make_event(2, 1, 2023, 1, "AB", "GOAL", 600),
        make_event(3, 1, 2023, 1, "AB", "full_time", 601),
        make_event(4, 2, 2023, 3, "CA", "full_time", None),
        make_event(5, 3, 2024, 1, "BA", "full_time", 0),
        make_event(6, 4, 2024, 1, "bA", "full_time", 30),
    ],
    "csv_lines": [
        {"file_name": "liga-2023-matches.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(CSV_LINES, 2)
    ],
    "season_files": [
        {
            "file_name": "a-2020.json",
            "content": '{"end": [{"x": 1}, {"x": null}, {}, 7], "n": 3}',
        },
        {"file_name": "b-2020.json", "content": '{"1": [{"x": "cut"'},
    ],
    "audit_log": [
        *[make_log_record("r1", 0, 10, 10, 100)] * 2,
        make_log_record("r2", 20, 22, 22, None),
        make_log_record("r2", 23, 25.5, 26, 130),
        make_log_record("r3", 30, 29, 31, 90),
        make_log_record("r4", 30, 31, 31, None),
    ],
}

# Expected rows per query, excluding the constant competition column and the hashed keys.
EXPECTED = {
    silver.goals_with_context: [
        (1, True, "1'", "Ana", "A", "Arena", "Um", 2, 0),
        (1, True, "2'", "Ana", "A", "Arena", "Um", 2, 0),
        (2, True, "3'", "Bia", "B", "Arena", "Dois", 1, 1),
        (4, False, "5'", "Bia", "A", N, "Novo", 1, 1),
        (5, False, "6'", "Ana", "A", N, "Novo", 1, 1),
        (5, False, "7'", "Ana", "A", N, "Novo", 1, 1),
    ],
    silver.standardize_dates: [
        (1, "2023-05-01", "2023-05-01"),
        (2, "2023-05-08", "2023-05-08"),
        (3, "1999-05-15", "2099-05-15"),
        (4, "2024-05-01", "2024-05-01"),
        (5, "2024-05-01", "2024-05-01"),
    ],
    leagues.standings_by_round: [
        (2023, 1, "A", 1, N, 3, 1, 1, 2, 2),
        (2023, 1, "B", 2, N, 0, 1, 0, -2, 0),
        (2023, 2, "A", 1, 1, 3, 1, 1, 2, 2),
        (2023, 2, "B", 3, 2, 1, 2, 0, -2, 1),
        (2023, 2, "C", 2, N, 1, 1, 0, 0, 1),
        (2024, 1, "A", 1, N, 4, 2, 1, 1, 2),
        (2024, 1, "B", 2, N, 1, 2, 0, -1, 1),
    ],
    leagues.all_time_standings: [
        ("A", 2023, 3, 2, 3, 2, 1, 1),
        ("A", 2024, 4, 2, 7, 4, 2, 1),
        ("B", 2023, 1, 2, 1, 2, 1, 2),
        ("B", 2024, 1, 2, 2, 4, 2, 2),
        ("C", 2023, 1, 2, 1, 2, 1, 3),
    ],
    leagues.home_away_performance: [
        (2023, "A", HOME, 3, 1, 100.0),
        (2023, "A", AWAY, 0, 1, 0.0),
        (2023, "B", HOME, 1, 1, 33.33),
        (2023, "B", AWAY, 0, 1, 0.0),
        (2023, "C", HOME, 0, 1, 0.0),
        (2023, "C", AWAY, 1, 1, 33.33),
        (2024, "A", AWAY, 4, 2, 66.67),
        (2024, "B", HOME, 1, 2, 16.67),
    ],
    leagues.home_advantage: [(HOME, 37.5, 4), (AWAY, 25.0, 4)],
    leagues.formation_performance: [
        ("Um", "4-4-2", 2, 2, 0, 0, 6, 100.0, 200 / 3),
        ("Um", "3-5-2", 1, 0, 0, 0, 0, 0.0, 100 / 3),
        ("Dois", "4-3-3", 3, 0, 1, 2, 1, 11.11, 100.0),
    ],
    leagues.club_form: [
        (1, "A", date(2023, 5, 1), 0, 0, 0, 0, N),
        (1, "B", date(2023, 5, 1), 0, 0, 0, 0, N),
        (2, "B", date(2023, 5, 8), 1, 0, 0, 2, 7),
        (2, "C", date(2023, 5, 8), 0, 0, 0, 0, N),
        (4, "A", date(2024, 5, 1), 1, 3, 2, 0, 366),
        (4, "B", date(2024, 5, 1), 2, 1, 1, 3, 359),
        (5, "A", date(2024, 5, 1), 2, 6, 3, 0, 0),
        (5, "B", date(2024, 5, 1), 3, 1, 1, 4, 0),
    ],
    leagues.head_to_head: [
        ("A", "B", 3, 2, 1, 0, 4, 1, 2023, 2024, 2),
        ("B", "C", 1, 0, 1, 0, 1, 1, 2023, 2023, 0),
    ],
    leagues.discipline_ranking: [
        (2023, "A", 2, 0, 0, 0.0, 3, 1),
        (2023, "B", 2, 1, 0, 0.5, 2, 2),
        (2023, "C", 2, 0, 1, 0.5, 1, 3),
        (2024, "A", 2, 0, 0, 0.0, 1, 1),
        (2024, "B", 2, 0, 0, 0.0, 1, 1),
    ],
    matches.stat_quantiles: [
        (2023, "Possession", 2, 40, 60, 40, 40, 60, 60),
        (2023, "Shots", 3, 4, 10, 4, 6, 10, 10),
        (2024, "Shots", 1, 8, 8, 8, 8, 8, 8),
    ],
    matches.club_stat_profile: [
        (2023, "A", 10, N, 60, N, N, N, N, N),
        (2023, "B", 5, N, 40, N, N, N, N, N),
        (2024, "A", 8, N, N, N, N, N, 10, 60),
    ],
    players.season_scorers: [
        (2023, "Ana", "A", 2, 100.0, 1),
        (2023, "Bia", "B", 1, 100.0, 2),
        (2024, "ana ", "A", 2, 200 / 3, 1),
        (2024, "Bia", "A", 1, 100 / 3, 2),
    ],
    players.player_club_history: [
        ("Ana", "A", 1, 2023, 2023, 2, 0, True),
        ("ana ", "A", 1, 2024, 2024, 2, 0, True),
        ("Bia", "B", 1, 2023, 2023, 1, 1, False),
        ("Bia", "A", 2, 2024, 2024, 1, 0, True),
        ("Caio", "C", 1, 2023, 2023, 0, 1, True),
    ],
    protected.protected_club_report: [
        (hash_club("A"), 4, 2, 5, 2),
        (hash_club("B"), 4, 0, 2, 1),
        (hash_club("C"), 2, 0, 1, 1),
    ],
    protected.reidentification_risk: [(2023, 3, 3, 3, 3, 1), (2024, 2, 2, 2, 2, 1)],
    monitoring.failed_tasks: [
        ("GOLD", "t", "x", 1, *[iso_timestamp_at(31)] * 3, "r4", N)
    ],
    monitoring.run_summary: [
        ("r1", 1, 1, 0, "SUCCESS", 100, timestamp_at(0), timestamp_at(10), 10.0),
        ("r2", 1, 2, 1, "RECOVERED", 130, timestamp_at(20), timestamp_at(25.5), 5.5),
        ("r3", 1, 1, 0, "SUCCESS", 90, timestamp_at(30), timestamp_at(29), -1.0),
        ("r4", 1, 1, 1, "FAILED", N, timestamp_at(30), timestamp_at(31), 1.0),
    ],
    monitoring.task_durations: [
        ("GOLD", "t", date(2025, 1, 1), 5, 2, 2, 2.5, 10.0, 10.0)
    ],
    monitoring.volume_drift: [
        ("t", "x", iso_timestamp_at(31), "r3", 90, 130, 90 / 130)
    ],
    monitoring.quality_report: [(2023, 3, 0, 1, 1, 1, 0), (2024, 2, 1, 0, 0, 1, 1)],
    monitoring.season_coverage: [
        (2023, 3, 3, 3, 3, 2, 2, 2),
        (2024, 1, 1, 2, 1, 1, 2, 0),
    ],
    monitoring.source_reconciliation: [
        (2023, 1, "A", "B", 2, 0, 2, 0, "AGREE"),
        (2023, 2, "B", "C", 1, 2, 1, 1, "DIFFERS"),
        (2023, 3, "C", "A", N, N, N, 1, "ONLY_JSON"),
        (2023, 9, "A", "C", 0, 0, N, N, "ONLY_CSV"),
    ],
    monitoring.result_corrections: [
        (
            2024,
            1,
            "B",
            "A",
            0,
            1,
            1,
            1,
            "RESULT_CHANGED",
            timestamp_at(4),
            timestamp_at(5),
        )
    ],
    monitoring.feed_latency: [
        (2023, 4, 1, 2, 600, 601, 601),
        (2024, 2, 0, 0, 0, 30, 30),
    ],
    monitoring.raw_shape_profile: [
        (2020, "x", "null", 1, 3),
        (2020, "x", "number", 1, 3),
    ],
    live.live_result_check: [
        (1, 2, 0, 1, 2, 0, "AGREE"),
        (2, 0, 0, 3, N, 1, "NO_SCORE"),
        (3, 0, 0, 5, 1, 1, "DIFFERS"),
        (4, 0, 0, N, N, N, "NO_MATCH"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("hand_worked"), TABLES)
    excluded_columns = ("competition", "match_id", "player_id", "club_id", "stadium_id")
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SALT_ENV_VAR, SALT)
        return map_jobs(
            spark,
            lambda query: query(spark, data_dir).drop(*excluded_columns).toArrow(),
            EXPECTED,
        )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query], EXPECTED[query])
