"""Watermarking and bounded-state deduplication of on-time events from the live feed.

The feed is expected in ``received_at`` order, within a tolerance of ``disorder_minutes``. State is
retained for that long, so rows that arrive later cannot be deduplicated. They are excluded from the
results, but ``start_windowed`` records them along with the events that are not on time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, least, lower, struct, when
from pyspark.sql.streaming import StreamingQuery

from matchlake.frames import union_all
from matchlake.operators.feed import ALLOWED_DELAY_MINUTES, is_on_time
from matchlake.scaling.filters import filter_without_pushdown
from matchlake.scaling.scratch import materialize
from matchlake.streaming.runner import LiveJob

WATERMARK_DELAY_MINUTES = 60


def on_time_events(
    df: DataFrame, disorder_minutes: int, event_type: str | None = None
) -> DataFrame:
    """Return deduplicated on-time events, optionally of one type, watermarked on ``event_time``.

    A single watermark tracks the maximum event time, so one future-dated event would close windows
    prematurely. A second watermark therefore tracks ``received_at``, capped at the current time, on
    a branch that emits no rows, and Spark uses the minimum of the two. Both are applied before the
    event type filter, so state is evicted even when that type is rare.
    """
    delay = f"{ALLOWED_DELAY_MINUTES + disorder_minutes} minutes"
    normalized_df = lower_case_types(df)
    on_time_df = normalized_df.filter(is_on_time()).withWatermark("event_time", delay)
    if event_type:
        on_time_df = filter_without_pushdown(
            on_time_df, col("event_type") == event_type
        )
    arrivals = normalized_df.withColumn(
        "event_time", least("received_at", current_timestamp())
    )
    watermark_df = filter_without_pushdown(
        arrivals.withWatermark("event_time", delay), "event_time > received_at"
    )
    return on_time_df.unionByName(watermark_df).dropDuplicates(
        ["event_id", "event_time"]
    )


def start_windowed(
    job: LiveJob,
    name: str,
    events: DataFrame,
    results: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str,
) -> StreamingQuery:
    """Start a query that writes results derived from ``on_time_events`` and the excluded events.

    Excluded events go to the ``late_events`` table with a ``reason`` of NOT_ON_TIME or BEHIND_FEED.
    Both outputs come from a single query so that they share the same watermark.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        is_behind_watermark = col("event.event_time") <= job.closed_until(
            name, batch_id
        )
        reason = when(~col("on_time"), "NOT_ON_TIME").when(
            is_behind_watermark, "BEHIND_FEED"
        )
        df = df.withColumn("reason", reason).filter(
            "result IS NOT NULL OR reason IS NOT NULL"
        )
        df = materialize(df)
        late_events = df.filter("reason IS NOT NULL").select("event.*", "reason")
        job.table("late_events").batch(batch_id).overwrite(late_events)
        write_batch(df.filter("result IS NOT NULL").select("result.*"), batch_id)

    flagged_events = events.select(
        struct("*").alias("event"), is_on_time().alias("on_time")
    )
    combined_df = union_all(
        [results.select(struct("*").alias("result")), flagged_events]
    )
    return job.for_each_batch(name, combined_df, process_batch, output_mode)


def lower_case_types(events: DataFrame) -> DataFrame:
    """Normalize ``event_type`` to lowercase."""
    return events.withColumn("event_type", lower("event_type"))
