"""Check that each query with DuckDB reference SQL returns the same columns, types and rows."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pyarrow as pa
import pytest

from matchlake.operators.privacy import SALT_ENV_VAR
from matchlake.queries import (
    builds,
    leagues,
    live,
    loads,
    matches,
    monitoring,
    players,
    protected,
    silver,
    sql,
    strength,
)
from matchlake.session import session_settings
from tests.hostile import write_tables
from tests.support import AT_SCALE_SETTINGS, SALT, assert_same_rows, run_sql_file

MODULES = (
    silver,
    leagues,
    matches,
    players,
    strength,
    protected,
    monitoring,
    loads,
    builds,
    live,
)
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and files(sql).joinpath(f"{name}.sql").is_file()
}

pytestmark = pytest.mark.parametrize("name", QUERIES)


def run_all_queries(spark, data_dir) -> dict[str, Future]:
    """Return a future of (Spark result, DuckDB result) for each query.

    Queries run concurrently because small jobs spend most of their time waiting.
    """

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow(), run_sql_file(
            data_dir, name
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setenv(SALT_ENV_VAR, SALT)
        return {name: pool.submit(run_query, name) for name in reversed(QUERIES)}


@pytest.fixture(scope="module")
def sample_results(spark, data_root):
    return run_all_queries(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def hostile_results(spark, hostile_dir):
    with session_settings(
        spark, {**AT_SCALE_SETTINGS, "spark.sql.session.timeZone": "America/Sao_Paulo"}
    ):
        return run_all_queries(spark, hostile_dir)


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    return run_all_queries(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


def assert_results_match(future: Future) -> int:
    actual, expected = future.result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    return len(actual)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def test_matches_sql_on_sample_data(name, sample_results):
    assert assert_results_match(sample_results[name]) > 0


def test_matches_sql_on_hostile_data_with_large_scale_plans(name, hostile_results):
    assert assert_results_match(hostile_results[name]) > 0


def test_matches_sql_on_empty_tables(name, empty_results):
    assert_results_match(empty_results[name])
