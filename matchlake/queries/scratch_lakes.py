"""Temporary lakes and catalog schemas that isolate the built-in jobs from production tables."""

import uuid

from pyspark.sql import SparkSession

from matchlake.plans.lake import Lake
from matchlake.scaling.scratch import create_scratch_folder
from matchlake.sources.archive import restore_files
from matchlake.sources.catalog import Schema
from matchlake.sources.inputs import input_path, read_input


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch folder."""
    return Lake(spark, create_scratch_folder(spark, "lake"))


def create_lake_from_bronze(
    spark: SparkSession, data_dir: str, by_season: bool = False
) -> Lake:
    """Create a lake that reads the Bronze table in ``data_dir`` without copying it."""
    bronze_path = input_path(data_dir, "raw_matches")
    return Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        by_season=by_season,
        bronze_path=bronze_path,
    )


def create_lake_from_season_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and restore the season files archived in ``data_dir`` to its landing folder."""
    lake = create_empty_lake(spark)
    restore_files(read_input(spark, data_dir, "season_files"), lake.folder("landing"))
    return lake


def create_scratch_schema(lake: Lake) -> Schema:
    """Create a uniquely named catalog schema. A persistent catalog keeps it until it is dropped."""
    return lake.schema(f"matchlake_{uuid.uuid4().hex}")
