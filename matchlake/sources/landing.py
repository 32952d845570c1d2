"""Read text files from landing folders, with one row per file or per numbered line.

Each file holds one season of one competition, so files stay small and only the file count grows.
A file's arrival time is its modification time. File names are percent-decoded, so they can contain
characters that the file system forbids. For files that Spark wrote as
``arrived_at=MICROS/file_name=NAME/part-*``, the arrival time and name come from the partition path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nvl,
    posexplode,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_micros,
    try_url_decode,
)

from matchlake import storage
from matchlake.functions.text import extract_or_null

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# By default Spark adds a 4 MB open cost to each file's size. Every task then gets the same number
# of small files, the first task gets all the largest, and each task writes a tiny output file.
FILE_PACKING_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


@dataclass(frozen=True)
class Delivery:
    """Landed ``files``, their metadata (``arrivals``), and all ``names``, including empty files."""

    files: DataFrame
    arrivals: DataFrame
    names: DataFrame


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as ``address``, ``file_name``, ``arrived_at`` and ``content``.

    Spark skips empty files.
    """
    return _with_lineage(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    )


def delivery_from_folder(spark: SparkSession, folder: str) -> Delivery:
    """Build a ``Delivery`` of all landed files from a single folder listing."""
    files_df = read_files(spark, folder)
    names_df = storage.listed_files(files_df).select(_file_name(col("address")))
    return Delivery(files_df, files_df.drop("content"), names_df)


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the same rows as ``read_files``, processing each file once regardless of its age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _with_lineage(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
    )


def delivery_from_batch(batch_df: DataFrame, listing_df: DataFrame) -> Delivery:
    """Build a ``Delivery`` from a ``stream_files`` micro-batch.

    ``listing_df`` holds the ``address`` and ``modified_at`` of each file in the batch.

    Spark rereads the whole batch for every file with a glob character in its path, such as
    ``liga-2020 [1].json``. Deduplication requires a shuffle, so it only runs on affected batches.
    """
    if not listing_df.filter(
        _url_decode(col("address")).rlike(r"[\[\]{}*?\\]")
    ).isEmpty():
        batch_df = batch_df.dropDuplicates(["file_name"])
    arrivals_df = listing_df.select(
        _lineage_columns(col("address"), col("modified_at"))
    )
    return Delivery(batch_df, arrivals_df, arrivals_df.select("file_name"))


def list_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List file names that match a glob after a leading ``_`` or ``.``, which Spark ignores."""
    return storage.list_entries(spark, folder, f"[_.]{pattern}")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every file as ``file_name``, 1-based ``line_no`` and ``line``."""
    lines = split(regexp_replace("content", r"\r?\n\z", ""), r"\r?\n")
    numbered_df = read_files(spark, folder).select("file_name", posexplode(lines))
    return numbered_df.selectExpr("file_name", "pos + 1L AS line_no", "col AS line")


def _with_lineage(files_df: DataFrame) -> DataFrame:
    lineage_cols = _lineage_columns(col("_metadata.file_path"), col("modificationTime"))
    return files_df.select(*lineage_cols, col("content").cast("string"))


def _lineage_columns(uri: Column, modified_at: Column) -> list[Column]:
    micros = extract_or_null(uri, r"/arrived_at=(-?[0-9]+)/file_name=").try_cast(
        "bigint"
    )
    return [
        # Normalize local URIs, which Spark reports with one or three slashes after the scheme.
        replace(uri, lit(":///"), lit(":/")).alias("address"),
        _file_name(uri),
        nvl(timestamp_micros(micros), modified_at).alias("arrived_at"),
    ]


def _file_name(uri: Column) -> Column:
    partition_value = extract_or_null(uri, r"/file_name=([^/]*)/part-[^/]*\z")
    encoded_name = nvl(partition_value, substring_index(uri, "/", -1))
    # Decode twice, because the URI percent-encodes the name a second time.
    return _url_decode(_url_decode(encoded_name)).alias("file_name")


def _url_decode(encoded: Column) -> Column:
    return nvl(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)
