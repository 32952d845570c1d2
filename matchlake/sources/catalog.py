"""Catalog schemas that let analysts query the data lake by table name."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from matchlake import storage

# Only identifiers matching this pattern are interpolated into SQL.
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Schema:
    """A schema named ``schema`` or ``catalog.schema``.

    Tables are stored under ``location`` if it is set, and are managed by the catalog otherwise.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    format: str = "parquet"

    def __post_init__(self) -> None:
        self.qualified()

    def create(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.qualified()}"
        if self.location:
            folder = storage.absolute_path(self.spark, self.location)
            statement += " LOCATION '{}'".format(
                folder.replace("\\", "\\\\").replace("'", "\\'")
            )
        self.spark.sql(statement)

    def publish(self, table: str, df: DataFrame) -> int:
        """Create or overwrite a table with ``df`` and return the number of rows written."""
        qualified_name = self.qualified(table)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        if self.location:
            # Without a path, Spark refuses to overwrite files of a table no longer in the catalog.
            writer.option(
                "path", storage.absolute_path(self.spark, f"{self.location}/{table}")
            )
        writer.saveAsTable(
            qualified_name, self.format, "overwrite", overwriteSchema=True
        )
        return observation.get["rows"]

    def read(self, table: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(self.qualified(table))

    def qualified(self, *table: str) -> str:
        """Return the quoted, qualified schema or table name, rejecting invalid identifiers."""
        parts = [*self.name.split(".", 1), *table]
        if invalid_parts := [
            part for part in parts if not _IDENTIFIER_PATTERN.fullmatch(part)
        ]:
            raise ValueError(
                f"Catalog names must match {_IDENTIFIER_PATTERN.pattern}, unlike {invalid_parts}."
            )
        return ".".join(f"`{part}`" for part in parts)
