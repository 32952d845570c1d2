"""The four stages that build the lake's layers, each from the stored data upstream of it.

Stages overwrite their tables, so they are safe to rerun. Each writes its tables concurrently and
returns their row counts, collected during the write.
"""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, current_timestamp

from matchlake.frames import create_small_df
from matchlake.operators import (
    dimensions,
    discipline,
    facts,
    privacy,
    results,
    scoring,
    statistics,
)
from matchlake.operators.cleansing import add_stage_metadata
from matchlake.plans.lake import DIMENSIONS, FACTS, LAYER_OF, MARTS, PROTECTED, Lake
from matchlake.scaling.concurrency import map_jobs
from matchlake.scaling.scratch import scratch_scope
from matchlake.session import session_settings
from matchlake.sources import landing, season_files
from matchlake.sources.tables import Table

RowCounts = dict[str, int]

# Maps each derived table to its operator, followed by the operator's source tables.
RECIPES = {
    "fact_match": (facts.fact_match, "matches"),
    "fact_goal": (facts.fact_goal, "matches"),
    "fact_card": (facts.fact_card, "matches"),
    "fact_stat": (facts.fact_stat, "matches"),
    "dim_club": (dimensions.dim_club, "fact_match"),
    "dim_stadium": (dimensions.dim_stadium, "fact_match"),
    "dim_player": (dimensions.dim_player, "fact_goal", "fact_card"),
    "standings": (results.standings, "fact_match"),
    "home_away_performance": (results.home_away_performance, "fact_match"),
    "scorer_ranking": (scoring.scorer_ranking, "fact_goal"),
    "season_goal_trend": (scoring.season_goal_trend, "fact_match"),
    "stat_averages": (statistics.stat_averages, "fact_stat"),
    "cards_by_club": (discipline.cards_by_club, "fact_card"),
    "coach_performance": (results.coach_performance, "fact_match"),
    "goal_minute_histogram": (scoring.goal_minute_histogram, "fact_goal"),
    "protected_players": (privacy.protected_players, "dim_player"),
    "protected_matches": (privacy.protected_matches, "fact_match"),
}


def build_bronze(lake: Lake) -> RowCounts:
    """Load all season files from the landing folder and record rejected files in quarantine."""
    delivery = landing.delivery_from_folder(lake.spark, lake.folder("landing"))
    with scratch_scope(), session_settings(lake.spark, landing.FILE_PACKING_SETTINGS):
        row_count, rejected_df = ingest_delivery(delivery, lake.table("matches"))
        lake.side_table("quarantine", "season_files").overwrite(
            rejected_df.union(hidden_file_quarantine_rows(lake))
        )
    return {"matches": row_count}


def ingest_delivery(
    delivery: landing.Delivery, bronze: Table, first_record_id: int = 0
) -> tuple[int, DataFrame]:
    """Write matches to Bronze, parsing each file once. Return the row count and rejected files."""
    observation = Observation()
    matches_df = season_files.bronze_matches(
        delivery.files, delivery.arrivals, first_record_id, observation
    )
    row_count = bronze.overwrite(matches_df)
    return row_count, season_files.rejected_files(
        delivery.names, bronze.read(matches_df.schema), observation
    )


def hidden_file_quarantine_rows(lake: Lake) -> DataFrame:
    """Return quarantine rows for hidden season files, which cannot be loaded until renamed."""
    file_names = landing.list_hidden_files(
        lake.spark, lake.folder("landing"), "*-*.json"
    )
    rows = [(name, "HIDDEN") for name in file_names]
    return create_small_df(lake.spark, rows, "file_name STRING, status STRING")


def build_silver(
    lake: Lake, table_names: Collection[str] = FACTS + DIMENSIONS
) -> RowCounts:
    """Write the facts, then build dimensions from the stored facts, which are cheaper to read."""
    row_counts = _build_tables(
        lake, [name for name in table_names if name in FACTS], derived
    )
    return row_counts | _build_tables(
        lake, [name for name in table_names if name not in FACTS], derived
    )


def build_gold(lake: Lake, table_names: Collection[str] = MARTS) -> RowCounts:
    """Write the Gold marts."""
    return _build_tables(lake, table_names, derived)


def build_protected(lake: Lake, salt: str | None = None) -> RowCounts:
    """Write the pseudonymized tables. Fail before any read or write if the salt is missing."""
    salt = privacy.require_salt(salt)

    def pseudonymize(name: str, input_dfs: list[DataFrame]) -> DataFrame:
        operator = RECIPES[name][0]
        return operator(*input_dfs, salt).withColumn(
            "protected_at", current_timestamp()
        )

    return _build_tables(lake, PROTECTED, pseudonymize)


def build_facts_as_of(
    lake: Lake, time: datetime, table_names: Collection[str] = FACTS
) -> RowCounts:
    """Rebuild the facts from deliveries ingested before ``time``, for a point-in-time restore."""
    bronze_df = lake.table("matches").read().filter(col("ingested_at") < time)
    return map_jobs(
        lake.spark,
        lambda name: lake.table(name).overwrite(derived(name, [bronze_df])),
        table_names,
    )


def refresh_seasons(
    lake: Lake, seasons: Collection[int], table_names: Collection[str] = FACTS
) -> RowCounts:
    """Rebuild the given season partitions of the facts from Bronze, leaving others unchanged."""
    if not all(lake.table(name).partition_by for name in table_names):
        raise ValueError(
            "Only the facts of a lake with by_season=True are refreshed by season."
        )
    bronze_df = lake.table("matches").read()

    def refresh_partitions(name: str) -> int:
        return lake.table(name).replace_partitions(derived(name, [bronze_df]), seasons)

    return map_jobs(lake.spark, refresh_partitions, table_names)


def read_tables(lake: Lake, table_names: Collection[str]) -> dict[str, DataFrame]:
    """Read the given tables concurrently and return their DataFrames keyed by name."""
    return map_jobs(lake.spark, lambda name: lake.table(name).read(), table_names)


def derived(name: str, input_dfs: list[DataFrame]) -> DataFrame:
    """Derive a Silver or Gold table, with audit columns, from the inputs listed in ``RECIPES``."""
    return with_audit_columns(name, RECIPES[name][0](*input_dfs))


def with_audit_columns(name: str, df: DataFrame) -> DataFrame:
    """Add the table's stage label and the processing timestamp."""
    return add_stage_metadata(df, f"{LAYER_OF[name]}_{name}")


def _build_tables(
    lake: Lake,
    table_names: Collection[str],
    transform: Callable[[str, list[DataFrame]], DataFrame],
) -> RowCounts:
    source_dfs = read_tables(
        lake, {source for name in table_names for source in RECIPES[name][1:]}
    )

    def write_table(name: str) -> int:
        input_dfs = [source_dfs[source] for source in RECIPES[name][1:]]
        with scratch_scope():
            return lake.table(name).overwrite(transform(name, input_dfs))

    return map_jobs(lake.spark, write_table, table_names)
