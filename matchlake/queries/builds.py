"""Layer builds and workflows, each run end to end in a scratch lake."""

import uuid
from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from matchlake.frames import union_all
from matchlake.operators.privacy import MissingSalt, require_salt
from matchlake.plans import (
    controls,
    health,
    increments,
    layers,
    publishing,
    retention,
    workflow,
)
from matchlake.plans.lake import FACTS, LAYERS
from matchlake.queries import leagues
from matchlake.queries.scratch_lakes import (
    create_empty_lake,
    create_lake_from_bronze,
    create_lake_from_season_files,
    create_scratch_schema,
)
from matchlake.scaling.scratch import materialize
from matchlake.sources.archive import restore_json_lines
from matchlake.sources.inputs import read_input


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven Silver tables and return their control totals."""
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake)
    return controls.silver_control_totals(lake)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact tables and the eight marts, and return the marts' control totals."""
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake, FACTS)
    layers.build_gold(lake)
    return controls.gold_control_totals(lake)


def protected_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the protected layer and its source tables, and return the layer's control totals."""
    salt = require_salt()
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake, ("fact_match", "fact_goal", "fact_card", "dim_player"))
    layers.build_protected(lake, salt)
    return controls.protected_control_totals(lake)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer downstream of Bronze and return the row counts of all 18 tables."""
    salt = require_salt()
    lake = create_lake_from_bronze(spark, data_dir)
    workflow.refresh(lake, stages=("silver", "gold", "security"), salt=salt)
    return health.check_table_health(lake, tuple(LAYERS)).select(
        "layer", "table_name", "row_count"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and reconcile their totals with each other and with Bronze."""
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake, FACTS)
    layers.build_gold(lake)
    return controls.reconcile_layers(lake)


def incremental_marts(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Run three incremental updates: deliveries before ``first_run_at``, the rest, then a no-op.

    Return each mart's change counts and control totals after each run.
    """
    lake = create_empty_lake(spark)
    deliveries_df = read_input(spark, data_dir, "raw_matches")
    reports = []
    in_first_run = col("ingested_at") < first_run_at
    for run_no, batch_filter in enumerate((in_first_run, ~in_first_run, None), 1):
        if batch_filter is not None:
            lake.table("matches").batch(run_no).overwrite(
                deliveries_df.filter(batch_filter)
            )
        report_df = increments.update_layers(lake).join(
            controls.gold_control_totals(lake), "table_name"
        )
        reports.append(materialize(report_df.withColumn("run_no", lit(run_no))))
    metric_columns = (
        "new_deliveries",
        "row_count",
        "control_total",
        "inserted",
        "updated",
    )
    return union_all(reports).select("run_no", "table_name", *metric_columns)


def retention_purge(
    spark: SparkSession, data_dir: str, first_retained_season: int = 2016
) -> DataFrame:
    """Build the layers on a copy of Bronze, purge expired names, and count the remaining names."""
    lake = create_empty_lake(spark)
    lake.table("matches").overwrite(read_input(spark, data_dir, "raw_matches"))
    layers.build_silver(lake)
    layers.build_gold(lake)
    retention.purge_names(lake, first_retained_season)
    return controls.retention_control_totals(lake)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run season files through Bronze and Silver to Gold, and return the run's audit records."""
    audit_df = workflow.refresh(create_lake_from_season_files(spark, data_dir))
    return audit_df.select("seq", "stage", "status", "records_processed")


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the last stage with a missing salt, resume the run, and return its audit records."""
    lake = create_lake_from_season_files(spark, data_dir)
    execution_id = str(uuid.uuid4())
    stages = tuple(workflow.DATA_STAGES)
    with suppress(MissingSalt):
        workflow.refresh(lake, execution_id, stages, salt="")
    audit_df = workflow.refresh(lake, execution_id, stages)
    return audit_df.select("seq", "stage", "status", "records_processed", "message")


def staged_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six scheduled tasks in order, and return the published tables with health status."""
    lake = create_lake_from_season_files(spark, data_dir)
    schema = create_scratch_schema(lake)
    execution_id = str(uuid.uuid4())
    reports = {
        stage: workflow.run_task(stage, lake, schema.name, execution_id)
        for stage in workflow.STAGES
    }
    health_df = reports["health-check"].select(
        concat_ws("_", "layer", "table_name").alias("table_name"),
        col("status").alias("health"),
    )
    published_df = reports["register"].filter("status = 'PUBLISHED'").drop("status")
    return published_df.join(health_df, "table_name", "left")


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake built up to Silver, and report which tables were published or skipped."""
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake)
    return publishing.publish_tables(lake, create_scratch_schema(lake))


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived audit files, publish them, and return the catalog table."""
    lake = create_empty_lake(spark)
    restore_json_lines(read_input(spark, data_dir, "audit_log"), lake.audit.folder)
    schema = create_scratch_schema(lake)
    publishing.publish_audit(lake.audit, schema)
    return schema.read(publishing.AUDIT_TABLE)


def standings_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standings to the catalog and query them with Spark SQL, as an analyst would."""
    schema = create_scratch_schema(create_empty_lake(spark))
    schema.create()
    schema.publish("gold_standings", leagues.standings(spark, data_dir))
    return spark.sql(f"""SELECT competition, season, rank, club, points
            FROM {schema.qualified("gold_standings")}
            ORDER BY season DESC, rank, competition, club""")


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's source marts and return the extract for its six panels."""
    lake = create_lake_from_bronze(spark, data_dir)
    layers.build_silver(lake, ("fact_match", "fact_goal"))
    layers.build_gold(lake, publishing.DASHBOARD_MARTS)
    return publishing.export_dashboard(lake)
