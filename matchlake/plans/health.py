"""Health check that verifies each expected table exists and its rows can be counted."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from matchlake import labels
from matchlake.frames import create_small_df
from matchlake.plans.lake import LAYERS, LAYER_OF, Lake
from matchlake.scaling.concurrency import map_jobs
from matchlake.sources.audit_log import describe_error
from matchlake.sources.tables import Table

# The protected layer is optional, so it is not checked by default.
CHECKED_LAYERS = ("bronze", "silver", "gold")


def check_table_health(
    lake: Lake, layers: tuple[str, ...] = CHECKED_LAYERS
) -> DataFrame:
    """Return the status and row count of every table in the given layers.

    Missing or unreadable tables are reported in the result instead of raising an error.
    """
    table_names = [name for layer in layers for name in LAYERS[layer]]
    results = map_jobs(
        lake.spark, lambda name: _inspect_table(lake.table(name)), table_names
    )
    return create_small_df(
        lake.spark,
        [(LAYER_OF[name], name, *result) for name, result in results.items()],
        "layer STRING, table_name STRING, status STRING, row_count BIGINT, detail STRING",
    )


def _inspect_table(table: Table) -> tuple[str, int, str | None]:
    try:
        if table.exists():
            return labels.HEALTHY, table.read().count(), None
    except (PySparkException, Py4JJavaError) as error:
        return labels.UNREADABLE, 0, describe_error(error)
    return labels.MISSING, 0, None
