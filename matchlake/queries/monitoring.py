"""Pipeline monitoring and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import audit, facts, feed, quality
from matchlake.queries.silver import bronze, fact_match, read_repartitioned_bronze
from matchlake.sources import flat_files, season_files
from matchlake.sources.inputs import read_input


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audit records, ordered by start time descending."""
    return audit.audit_history(read_input(spark, data_dir, "audit_log"))


def failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks whose latest run failed."""
    return audit.failed_tasks(read_input(spark, data_dir, "audit_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tasks, retries, status, data volume and duration of each run."""
    return audit.run_summary(read_input(spark, data_dir, "audit_log"))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and typical and tail durations per task and month."""
    return audit.task_durations(read_input(spark, data_dir, "audit_log"))


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs whose row count rose or fell sharply from the previous run."""
    return audit.volume_drift(read_input(spark, data_dir, "audit_log"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, unparseable values, score mismatches and orphan events per season."""
    events_df = read_input(spark, data_dir, "match_events")
    return quality.quality_report(bronze(spark, data_dir), events_df)


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches in each season that have statistics, scorers and cards."""
    return quality.season_coverage(bronze(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat and nested sources match by match."""
    flat_matches_df = flat_files.parse_flat_lines(
        read_input(spark, data_dir, "csv_lines"), "matches"
    )
    return quality.source_reconciliation(flat_matches_df, fact_match(spark, data_dir))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches whose score changed between their first and latest deliveries."""
    return quality.result_corrections(
        facts.fact_match(read_repartitioned_bronze(spark, data_dir))
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live feed duplicates, late events and typical latency per competition and season."""
    return feed.feed_latency(read_input(spark, data_dir, "match_events"))


def season_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file and report its status, rejection reason and data volume."""
    return season_files.validate_files(read_input(spark, data_dir, "season_files"))


def raw_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw match fields and their JSON types per season."""
    return season_files.shape_profile(read_input(spark, data_dir, "season_files"))
