"""Real-time match activity: windowed event counts and goals shortly after a red card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    pmod,
    sequence,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.dates import seconds_between
from matchlake.streaming.events import (
    WATERMARK_DELAY_MINUTES,
    on_time_events,
    start_windowed,
)
from matchlake.streaming.runner import LiveJob

AFTER_RED_MINUTES = 15

_SECONDS_PER_DAY = 86_400


def start_event_counts(
    job: LiveJob,
    events: DataFrame,
    days_per_partition: int = 1,
    disorder_minutes: int = WATERMARK_DELAY_MINUTES,
) -> list[StreamingQuery]:
    """Count on-time events by five-minute window, competition and event type.

    Other events go to ``late_events``. Windows are written while still open and upserted as more
    events arrive. Each micro-batch rewrites the partitions it affects, so use a large
    ``days_per_partition`` only for backfills.
    """
    keys = ("window_start", "competition", "event_type")
    on_time_df = on_time_events(events, disorder_minutes)
    grouped = on_time_df.groupBy(window("event_time", "5 minutes"), *keys[1:])
    totals = grouped.agg(
        count("*").alias("events"), F.max("event_time").alias("last_event_time")
    )
    counts = totals.selectExpr(
        "window.start AS window_start",
        *totals.columns[1:],
        f"unix_seconds(window.start) div {days_per_partition * _SECONDS_PER_DAY} AS period",
    )

    def upsert_counts(batch_df: DataFrame, _: int) -> None:
        job.table("event_counts", "period").merge(batch_df, keys)

    return [
        start_windowed(job, "event_counts", events, counts, upsert_counts, "update")
    ]


def read_event_counts(job: LiveJob) -> DataFrame:
    """Read the counts written by ``start_event_counts``."""
    return job.table("event_counts").read().drop("period")


def start_goals_after_red(
    job: LiveJob,
    events: DataFrame,
    lanes: int = 8,
    disorder_minutes: int = WATERMARK_DELAY_MINUTES,
) -> list[StreamingQuery]:
    """Join on-time red cards to goals in the following 15 minutes and append the pairs.

    The join key combines fixture, 15-minute time bucket and salt, which spreads out skewed fixtures
    and limits comparisons to nearby events. Each goal gets one salt value in its bucket. Red cards
    are far rarer, so they are replicated to every salt value of their own bucket and the next.
    ``lanes`` is the number of salt values and must not change across restarts.
    """
    base_slot = (
        expr(f"floor(unix_seconds(event_time) / {AFTER_RED_MINUTES * 60})") * lanes
    )

    def select_events(event_type: str, slot: Column) -> DataFrame:
        return on_time_events(events, disorder_minutes, event_type).select(
            "fixture_id",
            slot.alias("slot"),
            *(
                col(c).alias(f"{event_type}_{c}")
                for c in ("event_id", "event_time", "side")
            ),
        )

    red_cards = select_events(
        "red", explode(sequence(base_slot, base_slot + 2 * lanes - 1))
    )
    goals = select_events("goal", base_slot + pmod(xxhash64("event_id"), lanes))
    pairs = red_cards.join(goals, ["fixture_id", "slot"]).filter(
        f"""goal_event_time > red_event_time
            AND goal_event_time <= red_event_time + INTERVAL {AFTER_RED_MINUTES} MINUTES"""
    )
    has_valid_sides = expr(
        "red_side IN ('home', 'away') AND goal_side IN ('home', 'away')"
    )
    results = pairs.select(
        "red_event_id",
        "goal_event_id",
        "fixture_id",
        seconds_between("red_event_time", "goal_event_time").alias("seconds_after"),
        when(has_valid_sides, expr("red_side != goal_side")).alias("by_opponent"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.table("goals_after_red").batch(batch_id).overwrite(batch_df)

    return [
        start_windowed(job, "goals_after_red", events, results, write_batch, "append")
    ]


def read_goals_after_red(job: LiveJob) -> DataFrame:
    """Read the red card and goal pairs written by ``start_goals_after_red``."""
    return job.table("goals_after_red").read().drop("batch")
