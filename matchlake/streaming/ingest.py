"""Incremental Bronze ingestion: each season file is ingested once, when it lands.

Each micro-batch is written to partition ``batch=N`` of the Bronze and quarantine tables. A batch
replayed after a restart overwrites its own partition, so no matches are duplicated. Files modified
in place are not reprocessed; deliver them under a new name or run a full refresh.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from matchlake import schemas, storage
from matchlake.frames import create_small_df
from matchlake.plans import layers
from matchlake.plans.lake import Lake
from matchlake.session import session_settings
from matchlake.sources import landing
from matchlake.sources.tables import Table
from matchlake.streaming.runner import LiveJob, await_queries

# Quarantine partition for hidden files, which the stream never picks up.
_NO_BATCH = -1


def start_ingest(
    lake: Lake,
    trigger_interval: str | None = None,
    max_files_per_trigger: int = 100_000,
) -> list[StreamingQuery]:
    """Append matches from new landing files to Bronze and record rejected files in quarantine."""
    bronze = lake.table("matches")
    quarantine = lake.side_table("quarantine", "season_files")
    if bronze.exists() and not bronze.batches():
        raise ValueError(
            f"{bronze.path} was built by a full refresh and cannot be appended to."
        )

    job = LiveJob(lake.spark, lake.root, trigger_interval)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = landing.delivery_from_batch(
            batch_df, job.files_of("bronze", batch_id)
        )
        first_record_id = _next_record_id(bronze, batch_id)
        _, rejected = layers.ingest_delivery(
            delivery, bronze.batch(batch_id), first_record_id
        )
        quarantine.batch(batch_id).overwrite(rejected)

    storage.make_folder(lake.spark, lake.folder("landing"))
    hidden_files = layers.hidden_file_quarantine_rows(lake)
    if quarantine.batch(_NO_BATCH).exists() or not hidden_files.isEmpty():
        quarantine.batch(_NO_BATCH).overwrite(hidden_files)
    file_stream = landing.stream_files(
        lake.spark, lake.folder("landing"), max_files_per_trigger
    )
    return [job.for_each_batch("bronze", file_stream, ingest_batch)]


def ingest_new_files(lake: Lake) -> layers.RowCounts:
    """Ingest files that landed since the last run and return the number of matches added."""
    prior_batch_ids = lake.table("matches").batches()
    # Cap file listing parallelism; otherwise Spark launches one task per new file.
    parallelism = str(lake.spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with session_settings(lake.spark, listing_settings | landing.FILE_PACKING_SETTINGS):
        await_queries(start_ingest(lake))
    return {
        "matches": read_ingested(lake)
        .filter(col("batch") > max(prior_batch_ids, default=-1))
        .count()
    }


def read_ingested(lake: Lake) -> DataFrame:
    """Read Bronze with its ``batch`` column. The result is empty until a file is ingested."""
    bronze = lake.table("matches")
    ddl = f"{schemas.BRONZE}, batch BIGINT"
    return bronze.read(ddl) if bronze.exists() else create_small_df(lake.spark, [], ddl)


def _next_record_id(bronze: Table, batch_id: int) -> int:
    """Return the first record ID for a batch.

    IDs increase across batches, so only the latest non-empty prior batch needs to be read.
    """
    for prior_batch_id in reversed([b for b in bronze.batches() if b < batch_id]):
        record_ids = bronze.batch(prior_batch_id).read("record_id BIGINT")
        if (max_id := record_ids.agg(F.max("record_id")).first()[0]) is not None:
            return max_id + 1
    return 0
