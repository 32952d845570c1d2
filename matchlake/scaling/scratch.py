"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from matchlake import storage
from matchlake.scaling.sizes import fits_one_task

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_VERIFIED_SHARED_FOLDERS: set[str] = set()
_MAX_PROBES = 256


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = _create_temp_folder(spark, tempfile.gettempdir(), "session").path
        sc.setCheckpointDir(folder)
    require_shared_storage(spark, folder)
    return folder


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is on the local file system and the executors cannot read it.

    A local path may be mounted on every node, so access is tested with one probe file per core.
    """
    if _is_local(spark) or folder in _VERIFIED_SHARED_FOLDERS:
        return
    if storage.absolute_path(spark, folder).startswith("file:"):
        probe_folder = _create_temp_folder(spark, folder, "probe")
        try:
            for i in range(min(spark.sparkContext.defaultParallelism, _MAX_PROBES)):
                storage.write_text(spark, f"{probe_folder.path}/{i}", "probe")
            spark.read.option("ignoreMissingFiles", False).text(
                probe_folder.path
            ).count()
        except (PySparkException, Py4JJavaError) as error:
            raise RuntimeError(
                f"Executors cannot read {folder}; use shared storage."
            ) from error
        finally:
            probe_folder.remove()
    _VERIFIED_SHARED_FOLDERS.add(folder)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage and return its path.

    It is removed when the enclosing ``scratch_scope`` exits, or else when the application ends.
    """
    folder = _create_temp_folder(spark, shared_folder(spark), purpose)
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit. Required for long-running jobs.

    DataFrames from the block may depend on those folders, so write or collect them before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a table supports column pruning and gives Spark accurate size statistics.
    A long loop can alternate between two scratch folders instead of leaving a table per iteration.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is small enough that recomputing it is cheaper."""
    return df if fits_one_task(df) else materialize(df)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_temp_folder(
    spark: SparkSession, parent: str, purpose: str
) -> storage.TemporaryFolder:
    return storage.TemporaryFolder(
        spark, parent, f"matchlake-{purpose}-{uuid.uuid4().hex}"
    )
