"""Helpers for starting and awaiting streaming queries."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake import storage
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import scratch_scope
from matchlake.session import session_settings
from matchlake.sources.tables import Table

_STREAM_SETTINGS = {
    # No job waits for the watermark to emit results, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Spark's default, set explicitly because ``events.on_time_events`` relies on it.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveJob:
    """A streaming job's settings and the root directory for its tables and checkpoints.

    With a trigger ``interval`` such as ``'30 seconds'`` the job keeps running; without one it
    processes the available data and stops. ``state_partitions`` is fixed on the first start and
    defaults to the session's shuffle partitions. ``buckets`` must not change either. A micro-batch
    reads and rewrites only the buckets it affects, so choose enough that each one still fits in a
    single task as the data grows.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    buckets: int = 1024

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table under the job's directory."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by=partition_by)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new and updated rows to ``batch_fn``.

        The last batch may be replayed after a restart, so ``batch_fn`` must be idempotent. For a
        stateful stream, it must evaluate the batch exactly once. Its scratch space is cleaned up
        after each batch.
        """
        scoped_fn = scratch_scope()(batch_fn)
        return self._start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(scoped_fn)
        )

    def history(self, name: str, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append a batch to a journal table and return the deduplicated history of its keys.

        The keys must determine the ``bucket`` column. The journal replaces streaming state that
        could never be evicted. Appending the same batch twice does not change the result.
        """
        journal = self.table(name, "bucket")
        df = journal.read_partitions(journal.append(batch_df), batch_df.schema)
        return lookup_join(
            df, batch_df.select(*keys).distinct(), keys, "left_semi"
        ).distinct()

    def files_of(self, name: str, batch_id: int) -> DataFrame:
        """Read the ``address`` and ``modified_at`` of a batch's files from the file source log."""
        log_path = f"{self._progress(name)}/sources/0/{batch_id}{{,.compact}}"
        files = self.spark.read.json(
            log_path, "path STRING, timestamp BIGINT, batchId BIGINT"
        )
        batch_files = files.filter(col("batchId") == batch_id)
        return batch_files.selectExpr(
            "path AS address", "timestamp_millis(timestamp) AS modified_at"
        )

    def closed_until(self, name: str, batch_id: int) -> Column:
        """Return a batch's late-data cutoff, which is the previous batch's watermark."""
        offset_log = storage.read_text(
            self.spark, f"{self._progress(name)}/offsets/{batch_id - 1}"
        )
        millis = (
            json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
            if offset_log
            else 0
        )
        return timestamp_millis(lit(millis))

    def _progress(self, name: str) -> str:
        return f"{self.folder}/progress/{name}"

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STREAM_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session configuration when it starts.
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._progress(name)
            )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
