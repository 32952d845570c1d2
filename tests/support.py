"""Helpers shared by the tests."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.frames import create_small_df
from matchlake.queries.sql import render_statement
from matchlake.scaling.hot_groups import GROUP_ROWS_SETTING
from matchlake.scaling.sizes import TASK_BYTES_SETTING
from matchlake.sources.inputs import INPUT_SCHEMAS, input_path

# Test-only value, not a real secret.
SALT = "test-salt"

# Force large-scale query plans on small inputs: skew handling and shuffle joins.
AT_SCALE_SETTINGS = {
    TASK_BYTES_SETTING: "0",
    GROUP_ROWS_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(str(data_dir), name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_file(data_dir, name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB."""
    return run_sql(data_dir, render_statement(name, SALT))


def to_sorted_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def _sort_key(value):
    if value is None:
        return (0,)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def build_match_fact(spark, results) -> DataFrame:
    """Build a match fact DataFrame with sequential record IDs.

    Each result is ``(competition, season, round_no, home, away, home_score, away_score)``.
    """
    schema = """record_id BIGINT, competition STRING, season BIGINT, round_no BIGINT,
             home STRING, away STRING, home_score INT, away_score INT"""
    return create_small_df(
        spark, [(record_id, *row) for record_id, row in enumerate(results)], schema
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Run the query and return ``metric`` for each shuffle, starting with the last shuffle."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_metrics + [
            value
            for n in range(children.size())
            for value in collect_metrics(children.apply(n))
        ]

    df.collect()
    return collect_metrics(df._jdf.queryExecution().executedPlan())


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of every file under a local directory, keyed by path."""
    paths = Path(directory).rglob("*")
    return {str(path): path.stat().st_mtime_ns for path in paths if path.is_file()}
