"""Streaming jobs run against a replay of the archived feed.

The feed is replayed in batches, and the job is stopped and resumed between them. Each query returns
the job's output table, which is the same for any number of ``deliveries``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from matchlake.queries.silver import fact_match
from matchlake.scaling.scratch import create_scratch_folder
from matchlake.scaling.sizes import estimate_input_bytes, estimate_partitions
from matchlake.sources.archive import replay
from matchlake.sources.inputs import read_input
from matchlake.streaming import activity, alerts, fixtures
from matchlake.streaming.runner import LiveJob, await_queries

StreamStarter = Callable[[LiveJob, DataFrame], list[StreamingQuery]]

DELIVERIES = 2

# State is evicted only between batches, so large archives use more deliveries than requested.
_BATCH_BYTES_PER_PARTITION = 16 * 1024 * 1024


def live_event_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Count on-time events by five-minute window, competition and event type."""
    start = partial(activity.start_event_counts, days_per_partition=365)
    return activity.read_event_counts(
        _replay_events(spark, data_dir, start, deliveries)
    )


def live_goals_after_red(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the goals scored within 15 minutes after a red card."""
    job = _replay_events(spark, data_dir, activity.start_goals_after_red, deliveries)
    return activity.read_goals_after_red(job)


def live_scoreboard(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return the score, cards and status of each fixture."""
    job = _replay_events(spark, data_dir, fixtures.start_scoreboard, deliveries)
    return fixtures.read_scoreboard(job)


def live_standings(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return standings from finished fixtures, corrected for goals reported after full time."""
    job = _replay_events(spark, data_dir, fixtures.start_standings, deliveries)
    return fixtures.read_standings(job)


def live_result_check(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Reconcile each finished fixture with its stored match result."""
    start = partial(fixtures.start_result_check, matches=fact_match(spark, data_dir))
    return fixtures.read_result_check(
        _replay_events(spark, data_dir, start, deliveries)
    )


def live_failure_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return one alert per failed task, from audit records that arrive out of order."""
    audit_df = read_input(spark, data_dir, "audit_log")
    job = _replay(audit_df, F.hash("log_time"), alerts.start_failure_alerts, deliveries)
    return alerts.read_failure_alerts(job)


def _replay_events(
    spark: SparkSession, data_dir: str, start: StreamStarter, deliveries: int
) -> LiveJob:
    events_df = read_input(spark, data_dir, "match_events")
    return _replay(events_df, unix_micros("received_at"), start, deliveries)


def _replay(
    df: DataFrame, arrival_order: Column, start: StreamStarter, deliveries: int
) -> LiveJob:
    spark = df.sparkSession
    num_partitions = estimate_partitions(df)
    folder = create_scratch_folder(spark, "live")
    job = LiveJob(
        spark, folder, state_partitions=num_partitions, buckets=num_partitions
    )
    min_deliveries = estimate_input_bytes(df) // (
        num_partitions * _BATCH_BYTES_PER_PARTITION
    )
    for stream_df in replay(df, arrival_order, max(deliveries, min_deliveries)):
        await_queries(start(job, stream_df))
    return job
