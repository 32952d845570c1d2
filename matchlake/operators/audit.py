"""Reports on past runs, built from the audit log.

The log is append-only and a record can be written twice, so every summary deduplicates identical
records.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    struct,
    substring,
    try_divide,
    when,
)

from matchlake import labels
from matchlake.functions.dates import seconds_between, utc_time
from matchlake.scaling import windows
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.quantiles import quantile, with_cumulative_counts


def is_success() -> Column:
    """Return whether an audit record has a success status."""
    return col("status") == labels.SUCCESS


def is_failure() -> Column:
    """Return whether an audit record has a failed status."""
    return col("status") == labels.FAILED


def with_timestamps(log: DataFrame) -> DataFrame:
    """Parse the log's three time columns as timestamps; malformed values become null."""
    time_cols = ("start_time", "end_time", "log_time")
    return log.withColumns({name: utc_time(col(name)) for name in time_cols})


def audit_history(log: DataFrame) -> DataFrame:
    """Rank all records by start time, newest first. Ties share the same ``place``."""
    newest_first = desc_nulls_last("start_time")
    start_counts = log.groupBy("start_time").count()
    cumulative = windows.running_totals(
        start_counts, [], [newest_first], {"through": col("count")}
    )
    ranks = cumulative.selectExpr("start_time", "through - count + 1 AS place")
    detail_cols = ("execution_id", "stage", "task_name", "status", "records_processed")
    history = lookup_join(log, ranks, ["start_time"]).select(
        "place", *detail_cols, "start_time", "end_time", "message"
    )
    return history.orderBy("place", *detail_cols)


def failed_tasks(log: DataFrame) -> DataFrame:
    """Return the tasks that have failed since their last success, for alerting."""
    keys = ("stage", "task_name", "target_path")
    last_success = F.max(when(is_success(), col("log_time"))).alias("last_success")
    failures = lookup_join(
        log.filter(is_failure()), log.groupBy(*keys).agg(last_success), keys
    )
    unresolved = failures.filter(
        "last_success IS NULL OR log_time >= last_success"
    ).distinct()
    tasks = unresolved.groupBy(*keys, "last_success").agg(
        count("*").alias("failures"),
        F.min("log_time").alias("failing_since"),
        F.max(struct("log_time", "execution_id", "message")).alias("latest"),
    )
    return tasks.selectExpr(
        *keys,
        "failures",
        "failing_since",
        "latest.log_time AS last_failure",
        "last_success",
        "latest.execution_id",
        "latest.message",
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Summarize each run. A run is RECOVERED if all tasks succeeded but some needed a retry."""
    attempts = with_timestamps(log.distinct())
    tasks = attempts.groupBy("execution_id", "task_name").agg(
        count("*").alias("attempts"),
        count_if(is_failure()).alias("failures"),
        bool_or(is_success()).alias("done"),
        F.sum(when(is_success(), col("records_processed"))).alias("records_processed"),
        F.min("start_time").alias("started"),
        F.max("end_time").alias("ended"),
    )
    outcome = (
        when(~bool_and("done"), labels.FAILED)
        .when(F.sum("failures") > 0, "RECOVERED")
        .otherwise(labels.SUCCESS)
    )
    runs = tasks.groupBy("execution_id").agg(
        count("*").alias("tasks"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        outcome.alias("outcome"),
        F.sum("records_processed").alias("records_processed"),
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
    )
    return runs.withColumn("seconds", seconds_between("started", "ended"))


def task_durations(log: DataFrame) -> DataFrame:
    """Compute run and failure counts and median, p95 and max duration per task and UTC month.

    Duration statistics include only successful runs with a non-negative duration.
    """
    keys = ("stage", "task_name", "month_start")
    month = substring("start_time", 1, 7).try_cast("date")
    runs = with_timestamps(log.distinct().withColumn("month_start", month))
    has_valid_duration = is_success() & (col("end_time") >= col("start_time"))
    seconds = when(has_valid_duration, seconds_between("start_time", "end_time"))
    durations = runs.filter("start_time IS NOT NULL").withColumn("seconds", seconds)
    counts = durations.groupBy(*keys, "seconds").agg(
        count("*").alias("runs"),
        count_if(is_failure()).alias("failures"),
        count("seconds").alias("timed_runs"),
    )
    cumulative = with_cumulative_counts(counts, keys, "seconds", "timed_runs")
    return cumulative.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("runs", "failures", "timed_runs")),
        quantile("seconds", 50).alias("median_seconds"),
        quantile("seconds", 95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def volume_drift(log: DataFrame, tolerance_pct: int = 30) -> DataFrame:
    """Return successful runs whose row count differs from the previous one beyond the tolerance."""
    keys = ("task_name", "target_path")
    order_cols = ("log_time", "execution_id", "records_processed")

    def build_lag_cols(window: WindowSpec) -> dict[str, Column]:
        return {"previous_records": lag("records_processed").over(window)}

    successes = log.filter(is_success()).dropna(
        subset=["records_processed", "target_path"]
    )
    runs = windows.with_lookback_columns(
        successes.distinct().select(*keys, *order_cols),
        keys,
        order_cols,
        1,
        build_lag_cols,
    )
    prev_count = col("previous_records").cast("decimal(20, 0)")
    has_drift = (
        F.abs(col("records_processed") - prev_count) * 100 > prev_count * tolerance_pct
    )
    ratio = try_divide("records_processed", "previous_records")
    return runs.filter(has_drift).withColumn("ratio", ratio)
