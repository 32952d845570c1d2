"""Latency metrics for the live event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if, expr

from matchlake.functions.dates import seconds_between
from matchlake.scaling.quantiles import quantile, with_cumulative_counts
from matchlake.schemas import LEAGUE

# Maximum delay between event time and arrival for an event to count as on time.
ALLOWED_DELAY_MINUTES = 10


def is_on_time() -> Column:
    """Return whether an event has an event time and arrived within the allowed delay."""
    delay = seconds_between("event_time", "received_at")
    return (delay <= ALLOWED_DELAY_MINUTES * 60).eqNullSafe(True)


def feed_latency(events: DataFrame) -> DataFrame:
    """Summarize duplicates, late or untimestamped events, and delays per competition and season.

    Use these metrics to tune ``ALLOWED_DELAY_MINUTES``. Delays are rounded up to whole seconds,
    which keeps cardinality low enough to compute exact quantiles.
    """
    deduped = events.groupBy(*LEAGUE, "event_id", "event_time", "received_at").count()
    delay = ceil(seconds_between("event_time", "received_at")).alias("delay")
    counts = deduped.groupBy(*LEAGUE, delay).agg(
        count("*").alias("events"),
        expr("sum(count - 1) AS copies"),
        count_if(~is_on_time()).alias("not_on_time"),
        count("event_time").alias("timed"),
    )
    cumulative = with_cumulative_counts(counts, LEAGUE, "delay", "timed")
    return cumulative.groupBy(*LEAGUE).agg(
        *(F.sum(name).alias(name) for name in ("events", "copies", "not_on_time")),
        quantile("delay", 50).alias("median_delay"),
        quantile("delay", 99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )
