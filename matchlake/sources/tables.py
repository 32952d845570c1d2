"""File-based tables with overwrite, append and upsert operations."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit
from pyspark.sql.types import StructType

from matchlake import storage
from matchlake.frames import create_small_df
from matchlake.scaling.concurrency import map_jobs
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize, scratch_scope
from matchlake.session import shared_settings

ConflictResolver = Callable[[DataFrame, DataFrame], DataFrame]

_LOG = logging.getLogger(__name__)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING = "pending"

# Placeholder partition column and value for unpartitioned tables.
_WHOLE_COLUMN, _WHOLE = "table_rows", "all"

# Spark sorts rows by partition before writing, even if there is only one partition. With concurrent
# writers enabled, a task streams rows to the file and only sorts if it sees a second partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Hash keys make up much of a table's size, and Parquet's default codec does not compress them.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class Table:
    """A table stored at a path.

    ``partition_by`` must name a non-null, low-cardinality ``BIGINT`` or string column.

    Spark stages new partitions and commits them only after the whole job succeeds. Unpartitioned
    tables are stored as a single partition for the same guarantee, so a failed write leaves
    existing data intact. Concurrent writers are not supported, and a reader that listed files
    before a commit must retry.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return storage.has_entries(self.spark, self.path)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` to skip the schema inference job."""
        df = self.spark.read.load(
            self.path, self.format, schema, ignoreCorruptFiles=False
        )
        if self.partition_by and dict(df.dtypes)[self.partition_by] in ("int", "void"):
            df = df.withColumn(self.partition_by, col(self.partition_by).cast("bigint"))
        return df.drop(_WHOLE_COLUMN)

    def read_partitions(
        self, partitions: Collection[int], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        if paths := self._occupied(partitions):
            return self.spark.read.load(paths, self.format, schema, basePath=self.path)
        return create_small_df(self.spark, [], schema)

    def batches(self) -> list[int]:
        """Return the sorted batch IDs of a table partitioned by batch."""
        folders = storage.list_entries(self.spark, self.path, "batch=*")
        return sorted(int(name.removeprefix("batch=")) for name in folders)

    def batch(self, batch_id: int) -> "Table":
        """Return a batch partition as its own table, so a replay overwrites only that batch."""
        return replace(self, path=f"{self.path}/batch={batch_id}")

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the data and schema, all or nothing, and return the observed row count."""
        old_paths = {
            f"{self.path}/{name}"
            for name in storage.list_entries(self.spark, self.path)
        }
        if all(path.startswith(self._folder("")) for path in old_paths):
            metrics = self._write(self._gathered(df))
        else:
            # Dynamic overwrite cannot change the partition layout, so materialize the data first.
            with scratch_scope():
                metrics, old_paths = (
                    self._write(self._gathered(materialize(df)), "static"),
                    set(),
                )
        paths_to_empty = old_paths - set(map(self._folder, metrics["partitions"]))
        if not old_paths and not metrics["rows"]:
            paths_to_empty = {
                self._folder(_NULL_PARTITION if self.partition_by else _WHOLE)
            }
        for path in paths_to_empty:
            self._empty_partition(df, path)
        if old_paths and storage.read_text(self.spark, self._aside("state").path):
            storage.write_text(self.spark, self._aside("state").path, "")
        return metrics["rows"]

    def append(self, df: DataFrame) -> list[int | str]:
        """Append ``df`` and return the partition values written."""
        return self._write(self._gathered(df), mode="append")["partitions"]

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int | str]
    ) -> int:
        """Overwrite only the given partitions with their rows from ``df``, even if it has none."""
        is_partitioned = storage.has_entries(
            self.spark, self.path, f"{self.partition_by}=*"
        )
        if not is_partitioned and self.exists():
            raise ValueError(
                f"{self.path} was stored without partitions; overwrite it first."
            )
        filtered_df = df.filter(col(self.partition_by).isin(set(partitions)))
        metrics = self._write(self._gathered(filtered_df))
        for partition in set(partitions) - set(metrics["partitions"]):
            self._empty_partition(df, self._folder(partition))
        return metrics["rows"]

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        resolver: ConflictResolver | None = None,
    ) -> None:
        """Upsert one row per key. The key must determine the row's partition.

        Without ``resolver``, ``updates`` is upserted as is. Otherwise the upserted rows are
        ``resolver(existing, updates)``, where ``existing`` holds the stored rows with matching
        keys. The resolver must be idempotent. ``updates`` is evaluated exactly once, as required
        for the micro-batch of a stateful stream.

        Only affected partitions are rewritten, and they are not shuffled if ``updates`` is small.
        They are first staged and marked as pending. If the job stops during the commit, the next
        merge completes it before reading, so no rows are lost or duplicated.
        """
        schema = updates.schema
        observation = Observation()
        self._complete_merge(schema)
        with scratch_scope():
            updates = materialize(updates.observe(observation, self._partitions()))
            existing = self.read_partitions(observation.get["partitions"], schema)
            updated_keys = updates.select(*keys)
            if resolver:
                updated_keys = updated_keys.distinct()
                updates = resolver(
                    lookup_join(existing, updated_keys, keys, "left_semi"), updates
                )
            if self._occupied(observation.get["partitions"]):
                unchanged = lookup_join(existing, updated_keys, keys, "left_anti")
                self._aside("rows").overwrite(unchanged.unionByName(updates))
                storage.write_text(self.spark, self._aside("state").path, _PENDING)
                self._complete_merge(schema)
            elif not self._write(updates)["rows"] and not self.exists():
                self._empty_partition(updates, self._folder(_NULL_PARTITION))

    def _complete_merge(self, schema: StructType) -> None:
        state_path = self._aside("state").path
        if storage.read_text(self.spark, state_path) == _PENDING:
            self._write(self._aside("rows").read(schema))
            storage.write_text(self.spark, state_path, "")

    def _aside(self, name: str) -> "Table":
        """Return a staging table that is hidden from readers."""
        return Table(self.spark, f"{self.path}/_merge/{name}")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split large partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write(
        self, df: DataFrame, strategy: str = "dynamic", mode: str = "overwrite"
    ) -> dict:
        """Write ``df`` and return the row count and partition values written.

        ``strategy`` is the partition overwrite mode: ``dynamic`` replaces only the partitions
        present in ``df``, while ``static`` replaces the whole table.
        """
        if not self.partition_by:
            df = df.withColumn(_WHOLE_COLUMN, lit(_WHOLE))
        observation = Observation()
        observed_df = df.observe(
            observation, count("*").alias("rows"), self._partitions()
        )
        column = self.partition_by or _WHOLE_COLUMN
        writer = observed_df.write.options(**_FORMAT_OPTIONS.get(self.format, {}))
        with shared_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.save(
                self.path, self.format, mode, column, partitionOverwriteMode=strategy
            )
        metrics = observation.get
        _LOG.info("Wrote %d rows to %s", metrics["rows"], self.path)
        return metrics

    def _partitions(self) -> Column:
        if self.partition_by:
            return collect_set(self.partition_by).alias("partitions")
        return expr(f"IF(count(*) > 0, array('{_WHOLE}'), array()) AS partitions")

    def _folder(self, partition: int | str) -> str:
        return f"{self.path}/{self.partition_by or _WHOLE_COLUMN}={partition}"

    def _occupied(self, partitions: Collection[int]) -> list[str]:
        paths = map(self._folder, partitions)
        return [path for path in paths if storage.has_entries(self.spark, path)]

    def _empty_partition(self, df: DataFrame, path: str) -> None:
        """Write an empty partition, which also keeps an empty table's schema readable."""
        data_df = df.drop(self.partition_by or _WHOLE_COLUMN)
        data_df.limit(0).write.save(path, self.format, "overwrite")


def overwrite_all(dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
    """Overwrite several tables concurrently and return the row count of each."""
    spark = next(iter(dfs_by_table)).spark
    return map_jobs(
        spark, lambda table: table.overwrite(dfs_by_table[table]), dfs_by_table
    )
