"""Input size estimates for sizing partitions and choosing between regular and skew-aware plans."""

from pyspark.sql import DataFrame

TASK_BYTES_SETTING = "spark.matchlake.taskBytes"
DEFAULT_TASK_BYTES = 256 * 1024 * 1024

# Narrow rows use over 100 times their on-disk size in memory during sorting and grouping.
PART_BYTES_SETTING = "spark.matchlake.partBytes"
DEFAULT_PART_BYTES = 2 * 1024 * 1024

_MAX_PARTS = 20_000
_MIN_PARTITION_BYTES = 1024 * 1024

# Spark's default minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` from plan statistics, without running a job.

    Filters and aggregations are ignored, and a source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the entire input fits in one task, in which case no group can be too large."""
    max_task_bytes = df.sparkSession.conf.get(
        TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)
    )
    return estimate_input_bytes(df) < int(max_task_bytes)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small, compute-heavy input across all cores. Large inputs are already split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) < parallelism * _SMALLEST_SPLIT_BYTES:
        return df.repartition(parallelism, *keys)
    return df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition stored data by ``keys``, scaling the partition count with the input size.

    Windows and aggregates within the groups then need no further shuffle. By default, Spark sizes
    tasks by compressed bytes, which is a poor proxy for memory usage.
    """
    spark = df.sparkSession
    num_partitions = estimate_input_bytes(df) // int(
        spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(
        min(num_partitions, max(_MAX_PARTS, shuffle_partitions(df))), *keys
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the input size, capped at the session's shuffle partitions.

    Streaming queries need this because adaptive execution does not coalesce their small partitions.
    """
    return min(
        shuffle_partitions(df), 2 + estimate_input_bytes(df) // _MIN_PARTITION_BYTES
    )
