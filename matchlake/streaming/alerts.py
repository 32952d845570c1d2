"""Task failure alerts, updated incrementally from the audit log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    pmod,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.audit import is_failure, is_success
from matchlake.streaming.runner import LiveJob

_ALERT_KEY = ("execution_id", "task_name")


def start_failure_alerts(job: LiveJob, audit_log: DataFrame) -> list[StreamingQuery]:
    """Maintain one alert per run and failed task, marked resolved once a later attempt succeeds.

    Records can arrive in any order, so state could never be evicted. They are appended to a journal
    table instead of being held in the state store. All tasks of a run share one bucket.
    """

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        history = job.history("outcomes", batch_df, _ALERT_KEY)
        task_summary = history.groupBy(*_ALERT_KEY, "bucket").agg(
            count("failed_at").alias("failures"),
            F.min("failed_at").alias("first_failure"),
            F.max("failed_at").alias("last_failure"),
            F.min("error_type").alias("error_type"),
            expr("(max(succeeded_at) > max(failed_at)) IS TRUE AS resolved"),
        )
        job.table("alerts", "bucket").merge(
            task_summary.filter("failures > 0"), _ALERT_KEY
        )

    failure_columns = {
        "failed_at": col("log_time"),
        "error_type": substring_index("message", ":", 1),
        # The row hash distinguishes separate failures with the same timestamp from duplicates.
        "digest": sha2(to_json(struct(*audit_log.columns)), 256),
    }
    outcomes = audit_log.filter(is_failure() | is_success()).select(
        *_ALERT_KEY,
        *(
            when(is_failure(), column).alias(name)
            for name, column in failure_columns.items()
        ),
        when(is_success(), col("log_time")).alias("succeeded_at"),
        pmod(xxhash64("execution_id"), job.buckets).alias("bucket"),
    )
    return [job.for_each_batch("alerts", outcomes, upsert_alerts)]


def read_failure_alerts(job: LiveJob) -> DataFrame:
    """Read the alerts written by ``start_failure_alerts``."""
    return job.table("alerts").read().drop("bucket")
