"""Restore archived input tables to their original input formats for backfills.

Landed files and feeds are archived as tables. Restoring them as files or replaying them as streams
lets a backfill use the same code path as live input.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size

from matchlake import storage
from matchlake.scaling.scratch import require_shared_storage, create_scratch_folder

# Pickle this module by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that would hide a file from Spark, change its path, or make it look percent-encoded
# or compressed.
_UNSAFE_IN_NAME = (
    r"^[._]|_\Z|[%/:\\\x00-\x1f]|\.(?=(?:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)\Z)"
)


def restore_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``file_name`` from the executors, preserving ``arrived_at``.

    On a mounted file system these are regular files, and task retries are idempotent.
    """
    uri = urlsplit(storage.make_folder(files.sparkSession, folder))
    if uri.scheme != "file":
        restore_as_folders(files, folder)
        return
    require_shared_storage(files.sparkSession, folder)
    write_batches = partial(_write, unquote(uri.path))
    result_df = _with_arrival_micros(files).mapInArrow(write_batches, "nothing INT")
    result_df.write.format("noop").mode("append").save()


def restore_as_folders(files: DataFrame, folder: str) -> None:
    """Write the files partitioned by arrival time and name, which works on any file system."""
    _with_arrival_micros(files).write.mode("append").partitionBy(
        "arrived_at", "file_name"
    ).text(folder)


def restore_json_lines(df: DataFrame, folder: str) -> None:
    """Append the rows to a folder of JSON Lines files."""
    df.write.json(
        folder, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def replay(
    df: DataFrame, arrival_order: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Replay the rows into a new source folder in batches, yielding its stream after each batch.

    ``arrival_order`` is a non-null numeric column that orders the batches. Batches are roughly
    equal in size, and the caller is expected to consume each one before requesting the next.
    """
    spark = df.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(percentile_approx(arrival_order, quantiles, 20 * num_batches)).first()[0]
        or []
    )
    batch_index = size(F.filter(lit(bounds[:-1]), lambda bound: arrival_order > bound))
    staging_dir = create_scratch_folder(spark, "waiting")
    source_dir = create_scratch_folder(spark, "inbox")
    df.withColumn("instalment", batch_index).write.parquet(
        staging_dir, "append", "instalment"
    )

    stream_df = spark.readStream.schema(df.schema).parquet(
        source_dir, recursiveFileLookup=True
    )
    batch_dirs = storage.list_entries(spark, staging_dir)
    for name in sorted(batch_dirs, key=lambda name: int(name.partition("=")[2])):
        storage.rename(spark, f"{staging_dir}/{name}", f"{source_dir}/{name}")
        yield stream_df
    if not batch_dirs:
        # An empty file still triggers a micro-batch, which lets the job create its tables.
        df.write.parquet(source_dir, "append")
        yield stream_df


def _with_arrival_micros(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "unix_micros(arrived_at) AS arrived_at", "file_name", "content"
    )


def _write(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for micros, name, content in zip(*batch.columns):
            safe_name = re.sub(
                _UNSAFE_IN_NAME, lambda match: f"%{ord(match[0]):02X}", name.as_py()
            )
            Path(folder, safe_name).write_bytes(content.as_buffer())
            os.utime(Path(folder, safe_name), ns=(micros.as_py() * 1000,) * 2)
    yield from ()
