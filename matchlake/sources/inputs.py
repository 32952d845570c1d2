"""Read input tables stored as ``NAME.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.scaling.sizes import spread

INPUT_SCHEMAS = {
    "raw_matches": schemas.RAW_MATCHES,
    "season_files": schemas.SEASON_FILES,
    "match_lines": schemas.MATCH_LINES,
    "csv_lines": schemas.CSV_LINES,
    "match_events": schemas.MATCH_EVENTS,
    "audit_log": schemas.AUDIT_LOG,
}

# Repartition keys. JSON compresses so well that a few megabytes take many seconds to parse on
# a single core.
_DOCUMENT_KEYS = {"season_files": "file_name", "match_lines": "line_id"}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))
    return spread(df, _DOCUMENT_KEYS[table]) if table in _DOCUMENT_KEYS else df
