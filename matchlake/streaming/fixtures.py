"""Live scores, and the league standings and result checks derived from them.

Events count no matter how late they arrive, so these jobs use no watermark or streaming state.
Events are appended to a journal table bucketed by fixture, and each micro-batch re-aggregates its
fixtures from their deduplicated events. The cost of a batch depends on the buckets it affects, not
on how long the job has been running.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.facts import DELIVERY_ORDER
from matchlake.operators.results import standings
from matchlake.scaling.joins import latest_per_key
from matchlake.scaling.scratch import materialize
from matchlake.schemas import LEAGUE, MATCH_KEY, SCORES
from matchlake.streaming.events import lower_case_types
from matchlake.streaming.runner import LiveJob

# Consecutive IDs share a bucket, since feeds tend to assign fixture IDs in schedule order.
_FIXTURES_PER_RANGE = 1000

_SCORING_COLUMNS = ("fixture_id", "event_id", "event_type", "side")


def start_scoreboard(job: LiveJob, events: DataFrame) -> list[StreamingQuery]:
    """Maintain one row per fixture with its score, cards, status and latest event."""

    def upsert_scores(history: DataFrame) -> None:
        event_struct = (
            "if(event_time IS NULL, NULL, struct(event_time, event_id, event_type))"
        )
        totals = history.groupBy("fixture_id").agg(
            count("*").alias("events"),
            _count_goals("home").alias("home_goals"),
            _count_goals("away").alias("away_goals"),
            expr("count_if(event_type = 'yellow') AS yellow_cards"),
            expr("count_if(event_type = 'red') AS red_cards"),
            expr("count_if(event_type = 'full_time') > 0 AS finished"),
            expr(f"max({event_struct}).event_time AS last_event_time"),
            expr(f"max({event_struct}).event_type AS last_event_type"),
        )
        _upsert_fixtures(job, "scoreboard", totals)

    return _start(
        job, "scoreboard", events.select(*_SCORING_COLUMNS, "event_time"), upsert_scores
    )


def read_scoreboard(job: LiveJob) -> DataFrame:
    """Read the scoreboard written by ``start_scoreboard``."""
    return job.table("scoreboard").read().drop("bucket")


def start_standings(job: LiveJob, events: DataFrame) -> list[StreamingQuery]:
    """Maintain league standings from finished fixtures, recomputing only the affected buckets."""
    results = job.table("results", "bucket")
    standings_table = job.table("standings", "bucket")

    def update_standings(history: DataFrame) -> None:
        # A later full-time event can move a fixture to another league. The fixture keeps a row in
        # the bucket of every league it has been assigned to, but only counts in the current one.
        bucket_set = collect_set(
            when(col("event_type") == "full_time", _league_bucket(job))
        )
        finished = finished_fixtures(history, bucket_set.alias("bucket"))
        updates, buckets = _materialize_with_buckets(
            finished.withColumn("bucket", explode("bucket"))
        )
        results.merge(updates, ["fixture_id", "bucket"])
        affected_results = results.read_partitions(buckets, updates.schema)
        standings_df = standings(
            affected_results.filter(col("bucket") == _league_bucket(job))
        )
        standings_df = standings_df.withColumn("bucket", _league_bucket(job))
        if standings_table.exists():
            standings_table.replace_partitions(standings_df, buckets)
        else:
            standings_table.overwrite(standings_df)

    return _start(
        job, "standings", events.select(*_SCORING_COLUMNS, *MATCH_KEY), update_standings
    )


def read_standings(job: LiveJob) -> DataFrame:
    """Read the league standings written by ``start_standings``."""
    stat_columns = ("rank", "points", "played", "wins", "goals_for", "goals_against")
    return job.table("standings").read().select(*LEAGUE, "club", *stat_columns)


def store_deliveries(job: LiveJob, matches: DataFrame) -> None:
    """Snapshot the latest delivery of each match for the result check, bucketed by league."""
    deliveries = matches.select(*MATCH_KEY, *DELIVERY_ORDER, *SCORES)
    latest = latest_per_key(deliveries, MATCH_KEY, DELIVERY_ORDER)
    job.table("deliveries", "bucket").overwrite(
        latest.withColumn("bucket", _league_bucket(job))
    )


def start_result_check(
    job: LiveJob, events: DataFrame, matches: DataFrame
) -> list[StreamingQuery]:
    """Reconcile the live score of each finished fixture against the static match fact table.

    ``matches`` is read only on the job's first start. Call ``store_deliveries`` after rebuilding it.
    """
    deliveries = job.table("deliveries", "bucket")
    if not deliveries.exists():
        store_deliveries(job, matches)
    schema = matches.select(*MATCH_KEY, "record_id", *SCORES).schema

    def reconcile(history: DataFrame) -> None:
        finished = finished_fixtures(history).withColumn("bucket", _league_bucket(job))
        updates, buckets = _materialize_with_buckets(finished)
        candidates = deliveries.read_partitions(buckets, schema)
        _upsert_fixtures(job, "result_check", check_results(updates, candidates))

    return _start(
        job, "result_check", events.select(*_SCORING_COLUMNS, *MATCH_KEY), reconcile
    )


def read_result_check(job: LiveJob) -> DataFrame:
    """Read the reconciliation results written by ``start_result_check``."""
    return job.table("result_check").read().drop("bucket")


def finished_fixtures(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated events into the score of each finished fixture.

    The match key comes from the full-time event with the lowest ``event_id``.
    """
    struct_fields = ", ".join(("event_id", *MATCH_KEY))
    totals = events.groupBy("fixture_id").agg(
        expr(
            f"min(struct({struct_fields})) FILTER (WHERE event_type = 'full_time') AS match"
        ),
        _count_goals("home").alias("home_score"),
        _count_goals("away").alias("away_score"),
        *extra_aggs,
    )
    return (
        totals.filter("match IS NOT NULL")
        .select("*", "match.*")
        .drop("match", "event_id")
    )


def check_results(fixtures: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare the live and stored scores of each finished fixture and add a ``verdict``.

    ``deliveries`` must have at most one row per match.
    """
    stored_scores = deliveries.selectExpr(
        *MATCH_KEY,
        "record_id",
        "home_score AS stored_home",
        "away_score AS stored_away",
    )
    return fixtures.join(stored_scores, list(MATCH_KEY), "left").selectExpr(
        "fixture_id",
        "home_score AS live_home",
        "away_score AS live_away",
        "record_id",
        "stored_home",
        "stored_away",
        """CASE WHEN record_id IS NULL THEN 'NO_MATCH'
                WHEN stored_home IS NULL OR stored_away IS NULL THEN 'NO_SCORE'
                WHEN stored_home = home_score AND stored_away = away_score THEN 'AGREE'
                ELSE 'DIFFERS' END AS verdict""",
    )


def _start(
    job: LiveJob, name: str, events: DataFrame, update_fn: Callable[[DataFrame], None]
) -> list[StreamingQuery]:
    """Start a query that passes ``update_fn`` the deduplicated history of each batch's fixtures."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_fn(job.history(f"{name}_events", batch_df, ["fixture_id"]))

    bucketed = lower_case_types(events).withColumn("bucket", _fixture_bucket(job))
    return [job.for_each_batch(name, bucketed, process_batch)]


def _count_goals(side: str) -> Column:
    return expr(f"count_if(event_type = 'goal' AND side = '{side}')")


def _fixture_bucket(job: LiveJob) -> Column:
    return expr(f"pmod(fixture_id div {_FIXTURES_PER_RANGE}, {job.buckets})")


def _league_bucket(job: LiveJob) -> Column:
    return pmod("season", 10_000) * job.buckets + pmod(
        xxhash64("competition"), job.buckets
    )


def _materialize_with_buckets(df: DataFrame) -> tuple[DataFrame, list[int]]:
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, collect_set("bucket").alias("buckets"))
    )
    return materialized_df, observation.get["buckets"]


def _upsert_fixtures(job: LiveJob, table_name: str, fixtures: DataFrame) -> None:
    """Upsert one row per fixture into one of the job's tables."""
    bucketed = fixtures.withColumn("bucket", _fixture_bucket(job))
    job.table(table_name, "bucket").merge(bucketed, ["fixture_id"])
