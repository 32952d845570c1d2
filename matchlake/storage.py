"""Hadoop FileSystem helpers for any storage Spark supports. Not used for table data."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def list_entries(
    spark: SparkSession, folder: str, pattern: str = "[!_.]*"
) -> list[str]:
    """Return the sorted entry names matching a glob. The default skips those Spark ignores."""
    return sorted(
        status.getPath().getName()
        for status in _list_matching_statuses(spark, folder, pattern)
    )


def has_entries(spark: SparkSession, folder: str, pattern: str = "[!_.]*") -> bool:
    """Return whether ``list_entries`` would find anything, without fetching the names."""
    return len(_list_matching_statuses(spark, folder, pattern)) > 0


def listed_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file of ``df`` as ``address``, including empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    java_dataset = spark._jsparkSession.createDataset(file_uris, encoder)
    return DataFrame(java_dataset.toDF(), spark).toDF("address")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a new file under a hidden name, then rename it so readers never see a partial file."""
    write_text(spark, f"{folder}/_{name}", text)
    rename(spark, f"{folder}/_{name}", f"{folder}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, target = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, path)[1], target
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so a catalog resolves it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


class TemporaryFolder:
    """A newly created directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent.rstrip('/')}/{name}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _list_matching_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> list[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(pattern))


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _hadoop_fs_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
