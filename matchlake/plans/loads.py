"""Ingestion of the secondary sources: the match feed and the flat files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.operators.facts import DELIVERY_ORDER
from matchlake.plans.lake import Lake
from matchlake.scaling.joins import latest_per_key
from matchlake.schemas import MATCH_KEY, SCORES
from matchlake.sources import flat_files, match_feed
from matchlake.sources.tables import Table, overwrite_all


def load_feed(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Write the feed's matches, quarantine rejected lines, and return the stored matches."""
    table = lake.side_table("feed", "matches")
    matches_df = match_feed.feed_matches(lines_df)
    quarantine_table = lake.side_table("quarantine", "match_lines")
    overwrite_all(
        {table: matches_df, quarantine_table: match_feed.rejected_lines(lines_df)}
    )
    return table.read(matches_df.schema)


def load_flat_files(
    lake: Lake, lines_df: DataFrame, kinds: Collection[str] = tuple(flat_files.FIELDS)
) -> dict[str, DataFrame]:
    """Write one table per kind of flat file, quarantine malformed lines, and return the tables."""
    tables = {kind: lake.side_table("flat", kind) for kind in kinds}
    parsed_dfs = {
        tables[kind]: flat_files.parse_flat_lines(lines_df, kind) for kind in kinds
    }
    quarantine_table = lake.side_table("quarantine", "csv_lines", partition_by="kind")
    quarantine_table.replace_partitions(
        flat_files.malformed_lines(lines_df, *kinds), kinds
    )
    overwrite_all(parsed_dfs)
    return {
        kind: table.read(parsed_dfs[table].schema) for kind, table in tables.items()
    }


def current_results_table(lake: Lake) -> Table:
    """Return the table that holds the latest known result of each match."""
    return lake.side_table("feed", "current_results", partition_by="season")


def seed_results(lake: Lake, matches: DataFrame) -> int:
    """Overwrite the current results with the latest delivery of each match in ``fact_match``."""
    deliveries_df = matches.select(*MATCH_KEY, *SCORES, *DELIVERY_ORDER)
    latest_df = latest_per_key(deliveries_df, MATCH_KEY, DELIVERY_ORDER).selectExpr(
        *MATCH_KEY,
        *SCORES,
        "'KEPT' AS action",
        "record_id AS source_id",
        "ingested_at AS as_of"
    )
    return current_results_table(lake).overwrite(latest_df)


def merge_feed(lake: Lake, lines_df: DataFrame) -> None:
    """Upsert feed lines that have both club names into the current results.

    Only the affected season partitions are rewritten. The latest version of each match is kept,
    with ties resolved in favor of the feed. ``action`` records how a row relates to the seeded
    table. Splitting, reordering or replaying the feed produces the same result.
    """
    updates_df = match_feed.feed_results(lines_df).selectExpr(
        *MATCH_KEY,
        *SCORES,
        "'INSERTED' AS action",
        "line_id AS source_id",
        "landed_at AS as_of"
    )
    current_results_table(lake).merge(updates_df, MATCH_KEY, _resolve_latest_version)


def _resolve_latest_version(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    versions_df = existing_df.unionByName(updates_df).withColumn(
        "from_feed", expr("action != 'KEPT'")
    )
    is_seeded = expr("bool_or(action != 'INSERTED') AS seeded")
    latest_df = latest_per_key(
        versions_df, MATCH_KEY, ["as_of", "from_feed", "source_id"], is_seeded
    )
    action = expr("if(from_feed AND seeded, 'UPDATED', action)")
    return latest_df.withColumn("action", action).select(*updates_df.columns)
