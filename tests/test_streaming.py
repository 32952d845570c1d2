"""Test streaming jobs across micro-batches, restarts and replays using synthetic events."""

import json
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchlake import schemas
from matchlake.frames import create_small_df
from matchlake.plans import layers
from matchlake.queries import live, loads
from matchlake.scaling.concurrency import map_jobs
from matchlake.sources.archive import restore_as_folders
from matchlake.sources.tables import Table
from matchlake.streaming import activity, alerts, fixtures, ingest
from matchlake.streaming.runner import LiveJob, await_queries
from tests.small_season import SEASON
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    build_match_fact,
    to_sorted_tuples,
    run_sql_file,
)

KICK_OFF = datetime(2025, 5, 1, 16, tzinfo=timezone.utc)
DAY = 24 * 60


def make_event(
    event_id,
    event_type,
    minute,
    received=None,
    side="home",
    season=2025,
    fixture=1,
    league="liga",
):
    """Build an event row. Times are minutes after kick-off; `received` defaults to `minute`."""
    timestamps = (KICK_OFF + timedelta(minutes=n) for n in (minute, received or minute))
    return (
        event_id,
        fixture,
        league,
        season,
        1,
        "Alfa",
        "Beta",
        side,
        event_type,
        None,
        None,
        *timestamps,
    )


class EventFeed:
    def __init__(self, spark, folder):
        self.job = LiveJob(spark, str(folder), state_partitions=2)
        self.inbox = f"{folder}/inbox"

    def deliver(self, start, *events):
        """Append events to the inbox, run the job to completion, and return its main query."""
        spark = self.job.spark
        create_small_df(spark, events, schemas.MATCH_EVENTS).write.parquet(
            self.inbox, mode="append"
        )
        queries = start(
            self.job, spark.readStream.schema(schemas.MATCH_EVENTS).parquet(self.inbox)
        )
        await_queries(queries)
        return queries[0]


@pytest.fixture
def feed(spark, tmp_path) -> EventFeed:
    return EventFeed(spark, tmp_path)


def count_state_rows(query) -> int:
    return sum(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    )


def fail_once_after(monkeypatch, method_name: str):
    """Simulate a crash by raising an error after the next call to a Table method completes."""
    original = getattr(Table, method_name)

    def call_then_raise(*args):
        monkeypatch.setattr(Table, method_name, original)
        original(*args)
        raise OSError("stopped")

    monkeypatch.setattr(Table, method_name, call_then_raise)


def test_additional_restarts_do_not_change_results(spark, hostile_dir):
    query_names = [
        "live_event_counts",
        "live_goals_after_red",
        "live_standings",
        "live_failure_alerts",
    ]
    results = map_jobs(
        spark, lambda name: getattr(live, name)(spark, hostile_dir, 5), query_names
    )
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql_file(hostile_dir, name))


def test_future_dated_event_does_not_make_other_events_late(feed):
    start = activity.start_event_counts
    feed.deliver(start, make_event(1, "goal", 400 * DAY, received=1))
    feed.deliver(start, make_event(2, "goal", 2))
    feed.deliver(
        start,
        make_event(3, "GOAL", 3, received=13),
        make_event(4, "goal", 3, received=14),
    )
    feed.deliver(
        start,
        make_event(3, "GOAL", 3, received=13),
        make_event(5, "goal", 4, received=14),
    )
    assert [
        row[3] for row in to_sorted_tuples(activity.read_event_counts(feed.job))
    ] == [3, 1]
    assert to_sorted_tuples(
        feed.job.table("late_events").read().select("event_id")
    ) == [(4,)]


@pytest.mark.parametrize(
    "start", [activity.start_event_counts, activity.start_goals_after_red]
)
def test_state_size_is_bounded(feed, start):
    state_sizes = []
    for day in range(4):
        event_types = enumerate(["red", "goal"] * 10)
        events = [
            make_event(100 * day + n, event_type, day * DAY + 4 * n)
            for n, event_type in event_types
        ]
        state_sizes.append(count_state_rows(feed.deliver(start, *events)))
    assert state_sizes[3] == state_sizes[2] < 3 * state_sizes[0]


def test_state_expires_without_new_red_cards(feed):
    feed.deliver(activity.start_goals_after_red, make_event(0, "red", 0))
    state_sizes = []
    for day in range(1, 6):
        goals = [
            make_event(100 * day + n, "goal", day * DAY + 4 * n) for n in range(20)
        ]
        state_sizes.append(
            count_state_rows(feed.deliver(activity.start_goals_after_red, *goals))
        )
    assert state_sizes[4] == state_sizes[3] == state_sizes[2]


@pytest.mark.parametrize(("disorder_minutes", "behind"), [(60, [5, 6]), (DAY, [])])
@pytest.mark.parametrize(
    "start", [activity.start_event_counts, activity.start_goals_after_red]
)
def test_out_of_order_events_are_counted_or_recorded_as_late(
    feed, start, disorder_minutes, behind
):
    start_with_tolerance = partial(start, disorder_minutes=disorder_minutes)
    feed.deliver(start_with_tolerance, make_event(1, "shot", 180))
    # Spark closes windows one batch after the watermark has passed them.
    feed.deliver(
        start_with_tolerance, make_event(2, "red", 0), make_event(3, "goal", 1)
    )
    feed.deliver(
        start_with_tolerance,
        make_event(5, "red", 100),
        make_event(6, "goal", 110),
        make_event(7, "shot", 110.1),
    )
    late_df = feed.job.table("late_events").read().select("event_id", "reason")
    assert to_sorted_tuples(late_df) == [
        (event_id, "BEHIND_FEED") for event_id in behind
    ]
    if start is activity.start_event_counts:
        counts = activity.read_event_counts(feed.job).collect()
        assert sum(row.events for row in counts) == 6 - len(behind)
    else:
        assert activity.read_goals_after_red(feed.job).count() == (1 if behind else 2)


def test_very_late_goal_is_counted_exactly_once(spark, feed):
    matches_df = build_match_fact(spark, [("liga", 2025, 1, "Alfa", "Beta", 1, 0)])
    matches_df = matches_df.selectExpr("*", "now() AS ingested_at")

    def start(job, events_df):
        return [
            *fixtures.start_scoreboard(job, events_df),
            *fixtures.start_standings(job, events_df),
            *fixtures.start_result_check(job, events_df, matches_df),
        ]

    def read_outcome():
        points = (
            fixtures.read_standings(feed.job).filter("club = 'Alfa'").first().points
        )
        verdict = fixtures.read_result_check(feed.job).first().verdict
        return fixtures.read_scoreboard(feed.job).first().home_goals, points, verdict

    feed.deliver(
        start,
        make_event(1, "full_time", 95),
        make_event(2, "shot", 80, received=9000 * DAY),
    )
    feed.deliver(start, make_event(3, "shot", 90, received=200))
    assert read_outcome() == (0, 1, "DIFFERS")
    for _ in range(2):
        assert count_state_rows(feed.deliver(start, make_event(4, "goal", 10))) == 0
        assert read_outcome() == (1, 3, "AGREE")


def test_goal_rewrites_only_its_league_bucket(feed):
    leagues = enumerate(["liga", "copa", "serie"], 1)
    full_time_events = [
        make_event(n, "full_time", 95, fixture=5000 * n, league=name)
        for n, name in leagues
    ]
    feed.deliver(fixtures.start_standings, *full_time_events)
    mtimes_before = get_file_mtimes(feed.job.folder)
    feed.deliver(fixtures.start_standings, make_event(9, "goal", 10, fixture=5000))
    mtimes_after = get_file_mtimes(feed.job.folder)
    changed_folders = {
        Path(path).parent for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    rewritten_tables = sorted(
        folder.parent.name
        for folder in changed_folders
        if folder.name.startswith("bucket=")
    )
    assert rewritten_tables == ["results", "standings", "standings_events"]
    assert (
        sum(row.points for row in fixtures.read_standings(feed.job).collect())
        == 3 + 2 + 2
    )


def test_goal_joins_to_late_arriving_red_card(feed):
    start = activity.start_goals_after_red
    feed.deliver(start, make_event(1, "red", 0), make_event(2, "goal", 15, side="away"))
    feed.deliver(
        start,
        make_event(3, "red", 14, received=24),
        make_event(2, "goal", 15, side="away"),
    )
    expected = [(1, 2, 1, 900.0, True), (3, 2, 1, 60.0, True)]
    assert to_sorted_tuples(activity.read_goals_after_red(feed.job)) == expected


def test_late_events_correct_standings(feed):
    def read_points():
        return to_sorted_tuples(
            fixtures.read_standings(feed.job).select("season", "club", "points")
        )

    start = fixtures.start_standings
    feed.deliver(start, make_event(5, "goal", 10))
    assert read_points() == []
    feed.deliver(start, make_event(9, "full_time", 95))
    assert read_points() == [(2025, "Alfa", 3), (2025, "Beta", 0)]
    feed.deliver(start, make_event(7, "goal", 80, received=30 * DAY, side="away"))
    assert read_points() == [(2025, "Alfa", 1), (2025, "Beta", 1)]
    feed.deliver(start, make_event(8, "full_time", 95, received=31 * DAY, season=2024))
    assert read_points() == [(2024, "Alfa", 1), (2024, "Beta", 1)]


def test_batch_replay_after_crash_is_idempotent(feed, monkeypatch):
    feed.deliver(fixtures.start_scoreboard, make_event(1, "goal", 10))
    fail_once_after(monkeypatch, "merge")
    with pytest.raises(StreamingQueryException):
        feed.deliver(fixtures.start_scoreboard, make_event(2, "goal", 20))
    feed.deliver(fixtures.start_scoreboard, make_event(3, "red", 30))
    scoreboard_df = fixtures.read_scoreboard(feed.job)
    assert to_sorted_tuples(
        scoreboard_df.select("events", "home_goals", "last_event_type")
    ) == [(3, 2, "red")]


def test_incremental_ingest_loads_each_file_exactly_once(lake, monkeypatch):
    ingest.ingest_new_files(lake)
    Path(lake.folder("landing"), "league-2003 [1].json").write_text(json.dumps(SEASON))
    Path(lake.folder("landing"), "league-2004.json").write_text(json.dumps(SEASON))
    Path(lake.folder("landing"), "league-2005.json").write_text('{"final": []}')
    fail_once_after(monkeypatch, "overwrite")
    with pytest.raises(StreamingQueryException):
        ingest.ingest_new_files(lake)
    for _ in range(2):
        ingest.ingest_new_files(lake)

    bronze_df = ingest.read_ingested(lake)
    assert to_sorted_tuples(bronze_df.groupBy("season").count()) == [
        (2003, 4),
        (2004, 4),
        (2024, 4),
    ]
    assert bronze_df.select("record_id").distinct().count() == 12
    quarantine_df = lake.side_table("quarantine", "season_files").read()
    assert to_sorted_tuples(quarantine_df) == [("league-2005.json", "BAD_ROUND", 1)]
    assert layers.build_silver(lake)["fact_goal"] == 15


def test_incremental_ingest_of_files_restored_as_folders(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(loads, "restore_files", restore_as_folders)
    actual_df = loads.incremental_ingest(spark, hostile_dir)
    assert_same_rows(actual_df, run_sql_file(hostile_dir, "incremental_ingest"))


def test_running_alert_job_processes_new_audit_records(lake):
    def failing_task():
        raise TimeoutError("made up: too slow")

    job = LiveJob(
        lake.spark, lake.folder("alerts"), interval="1 second", state_partitions=2
    )
    (query,) = alerts.start_failure_alerts(job, lake.audit.stream())
    try:
        with pytest.raises(TimeoutError):
            lake.audit.run_task(failing_task, "run", "GOLD", "build_gold")
        query.processAllAvailable()
        assert to_sorted_tuples(alerts.read_failure_alerts(job))[0][-2:] == (
            "TimeoutError",
            False,
        )
        lake.audit.run_task(dict, "run", "GOLD", "build_gold")
        query.processAllAvailable()
        assert [
            row[-1] for row in to_sorted_tuples(alerts.read_failure_alerts(job))
        ] == [True]
    finally:
        query.stop()
