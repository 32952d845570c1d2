"""Publishing of lake data as catalog tables for analysts and as an extract for dashboards."""

from pyspark.sql import DataFrame

from matchlake.frames import create_small_df
from matchlake.operators.audit import with_timestamps
from matchlake.operators.reports import dashboard_panels
from matchlake.plans.lake import LAYER_OF, Lake
from matchlake.plans.layers import read_tables
from matchlake.scaling.concurrency import map_jobs
from matchlake.sources.audit_log import AuditLog
from matchlake.sources.catalog import Schema

AUDIT_TABLE = "run_audit"

# The dashboard's source marts, in the argument order of ``dashboard_panels``.
DASHBOARD_MARTS = (
    "standings",
    "home_away_performance",
    "scorer_ranking",
    "season_goal_trend",
    "goal_minute_histogram",
)

_REPORT_SCHEMA = "table_name STRING, status STRING, row_count BIGINT"


def publish_tables(lake: Lake, schema: Schema) -> DataFrame:
    """Copy existing layer tables to ``<layer>_<name>`` in the schema, and report on all 18."""
    schema.create()

    def publish_table(name: str) -> tuple:
        table = lake.table(name)
        target_name = f"{LAYER_OF[name]}_{name}"
        return _make_report_row(
            target_name,
            schema.publish(target_name, table.read()) if table.exists() else None,
        )

    return create_small_df(
        lake.spark,
        map_jobs(lake.spark, publish_table, LAYER_OF).values(),
        _REPORT_SCHEMA,
    )


def publish_audit(audit_log: AuditLog, schema: Schema) -> DataFrame:
    """Publish the audit log, if it exists, with parsed timestamps, and return a status report."""
    row_count = None
    if audit_log.exists():
        schema.create()
        row_count = schema.publish(AUDIT_TABLE, with_timestamps(audit_log.read()))
    return create_small_df(
        audit_log.spark, [_make_report_row(AUDIT_TABLE, row_count)], _REPORT_SCHEMA
    )


def export_dashboard(lake: Lake) -> DataFrame:
    """Write the data for all dashboard panels as one extract, and return the stored rows."""
    panels_df = dashboard_panels(*read_tables(lake, DASHBOARD_MARTS).values())
    extract_table = lake.side_table("extracts", "dashboard")
    extract_table.overwrite(panels_df)
    return extract_table.read(panels_df.schema)


def _make_report_row(table_name: str, row_count: int | None) -> tuple:
    return table_name, "SKIPPED" if row_count is None else "PUBLISHED", row_count
