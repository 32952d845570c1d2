"""Orchestration of the audited refresh, as a single run or as individually scheduled tasks.

Tasks share state only through storage, where they write start and success markers. Any process
can therefore resume a run, and a killed task is treated as incomplete.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from matchlake import storage
from matchlake.frames import create_small_df
from matchlake.plans import layers
from matchlake.plans.health import check_table_health
from matchlake.plans.lake import Lake
from matchlake.plans.publishing import publish_audit, publish_tables
from matchlake.streaming.ingest import ingest_new_files

# Maps each audited stage to its source folder.
DATA_STAGES = {
    "bronze": "landing",
    "silver": "bronze",
    "gold": "silver",
    "security": "silver",
}
STAGES = (*DATA_STAGES, "register", "health-check")
REFRESH_STAGES = ("bronze", "silver", "gold")


class UpstreamStageError(RuntimeError):
    """Raised when a task starts before all upstream stages have succeeded in the same run."""


def run_task(
    stage: str,
    lake: Lake,
    schema_name: str,
    execution_id: str | None,
    salt: str | None = None,
) -> DataFrame:
    """Run one of the ``STAGES`` and return its report, which has one row per table.

    All upstream stages must have succeeded under the same execution ID. Without an ID, the task
    runs standalone against the current state of the lake.
    """
    _validate_stages([stage], STAGES)
    schema = lake.schema(schema_name)
    for upstream in STAGES[: STAGES.index(stage)] if execution_id else ():
        if not _has_succeeded(upstream, lake, execution_id):
            raise UpstreamStageError(
                f"Stage {upstream} has not succeeded in run {execution_id}."
            )
    execution_id = execution_id or str(uuid.uuid4())
    if stage == "register":
        with _track_stage_status(stage, lake, execution_id):
            return publish_tables(lake, schema).union(publish_audit(lake.audit, schema))
    if stage == "health-check":
        return check_table_health(lake)
    return row_count_report(lake, _run_data_stage(stage, lake, execution_id, salt))


def run_ingest(lake: Lake, execution_id: str | None = None) -> DataFrame:
    """Run the Bronze stage on newly landed files only, and report the number of matches added."""
    execution_id = execution_id or str(uuid.uuid4())
    return row_count_report(
        lake, _run_data_stage("bronze", lake, execution_id, incremental=True)
    )


def row_count_report(lake: Lake, row_counts: layers.RowCounts) -> DataFrame:
    """Convert per-table row counts to a DataFrame."""
    return create_small_df(
        lake.spark, row_counts.items(), "table_name STRING, row_count BIGINT"
    )


def refresh(
    lake: Lake,
    execution_id: str | None = None,
    stages: Sequence[str] = REFRESH_STAGES,
    salt: str | None = None,
) -> DataFrame:
    """Run data stages in order and return the run's audit records.

    The first failure is recorded and raised. Calling again with the same execution ID resumes the
    run, skipping stages that have already succeeded.
    """
    _validate_stages(stages, tuple(DATA_STAGES))
    execution_id = execution_id or str(uuid.uuid4())
    for stage in DATA_STAGES:
        if stage in stages and not _has_succeeded(stage, lake, execution_id):
            _run_data_stage(stage, lake, execution_id, salt)
    return read_audit_records(lake, execution_id)


def read_audit_records(lake: Lake, execution_id: str) -> DataFrame:
    """Return a run's audit records, ordered by start time and numbered in ``seq``."""
    audit_df = lake.audit.read().filter(col("execution_id") == execution_id)
    seq = row_number().over(Window.partitionBy("execution_id").orderBy("start_time"))
    return audit_df.select(seq.alias("seq"), "*").orderBy("seq")


def _run_data_stage(
    stage: str,
    lake: Lake,
    execution_id: str,
    salt: str | None = None,
    incremental: bool = False,
) -> layers.RowCounts:
    builders = {
        "bronze": lambda: (
            ingest_new_files(lake) if incremental else layers.build_bronze(lake)
        ),
        "silver": lambda: layers.build_silver(lake),
        "gold": lambda: layers.build_gold(lake),
        "security": lambda: layers.build_protected(lake, salt),
    }
    source_path = lake.folder(DATA_STAGES[stage])
    target_path = lake.folder(stage)
    with _track_stage_status(stage, lake, execution_id):
        return lake.audit.run_task(
            builders[stage],
            execution_id,
            stage.upper(),
            f"build_{stage}",
            source_path,
            target_path,
        )


@contextmanager
def _track_stage_status(stage: str, lake: Lake, execution_id: str) -> Iterator[None]:
    folder = _marker_folder(stage, lake, execution_id)
    marker_index = len(storage.list_entries(lake.spark, folder))
    storage.write_text(lake.spark, f"{folder}/{marker_index:06d}-started", "")
    yield
    storage.write_text(lake.spark, f"{folder}/{marker_index + 1:06d}-succeeded", "")


def _has_succeeded(stage: str, lake: Lake, execution_id: str) -> bool:
    markers = storage.list_entries(
        lake.spark, _marker_folder(stage, lake, execution_id)
    )
    return bool(markers) and markers[-1].endswith("-succeeded")


def _marker_folder(stage: str, lake: Lake, execution_id: str) -> str:
    """Return a stage's marker folder. The execution ID is hashed as it may not be path-safe."""
    return f"{lake.folder('runs')}/{hashlib.sha256(execution_id.encode()).hexdigest()}/{stage}"


def _validate_stages(stages: Sequence[str], valid_stages: Sequence[str]) -> None:
    for stage in stages:
        if stage not in valid_stages:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(valid_stages)}."
            )
