"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter rows by ``condition`` while preventing predicate pushdown.

    Spark pushes a regular filter towards the scan by inlining the expression of every column it
    references. For a parsed document or a normalized name, that repeats the work once per
    reference. Exploding a single-element or null array also filters rows, but is not pushed down.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    return df.withColumn("_kept", explode(when(predicate, array(lit(True))))).drop(
        "_kept"
    )
