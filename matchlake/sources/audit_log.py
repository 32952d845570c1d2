"""The audit log: a folder of JSON Lines files with one record per finished task."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from matchlake import labels, schemas, storage
from matchlake.frames import create_small_df

MAX_MESSAGE_LENGTH = 2000

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditLog:
    """Append-only task log. Each record is a new file, so concurrent runs never conflict."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether any audit file exists."""
        return storage.has_entries(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Read all records, with timestamps as strings. A missing log gives an empty DataFrame."""
        if not self.exists():
            return create_small_df(self.spark, [], schemas.AUDIT_LOG)
        return self.spark.read.schema(schemas.AUDIT_LOG).json(self.folder)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of existing and newly appended records."""
        storage.make_folder(self.spark, self.folder)
        return self.spark.readStream.schema(schemas.AUDIT_LOG).json(self.folder)

    def run_task(
        self,
        task: Callable[[], dict[str, int]],
        execution_id: str,
        stage: str,
        task_name: str,
        source_path: str | None = None,
        target_path: str | None = None,
    ) -> dict[str, int]:
        """Run a task that returns per-table row counts and log its outcome, re-raising errors."""
        record = {
            "execution_id": execution_id,
            "stage": stage,
            "task_name": task_name,
            "source_path": source_path,
            "target_path": target_path,
            "start_time": _utc_timestamp(),
        }
        try:
            row_counts = task()
        except Exception as error:
            self._append(record, labels.FAILED, None, describe_error(error))
            raise
        self._append(record, labels.SUCCESS, sum(row_counts.values()), "task finished")
        return row_counts

    def _append(
        self, record: dict, status: str, row_count: int | None, message: str
    ) -> None:
        end_time = _utc_timestamp()
        outcome = {"status": status, "records_processed": row_count, "message": message}
        line = json.dumps(
            {**record, **outcome, "end_time": end_time, "log_time": _utc_timestamp()}
        )
        storage.write_file_atomically(
            self.spark, self.folder, f"{uuid.uuid4().hex}.json", line + "\n"
        )
        _LOG.info(
            "Task %s of run %s: %s", record["task_name"], record["execution_id"], status
        )


def describe_error(error: Exception) -> str:
    """Format an error as ``Type: message``, truncated to ``MAX_MESSAGE_LENGTH``."""
    return f"{type(error).__name__}: {error}"[:MAX_MESSAGE_LENGTH]


def _utc_timestamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
