"""Backfill goals, cards and statistics from the flat files for matches that have none in Bronze."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from matchlake import labels
from matchlake.frames import union_all
from matchlake.operators import facts
from matchlake.operators.cleansing import dedup_matches, drop_blank, normalize_names
from matchlake.operators.statistics import STAT_NAMES
from matchlake.scaling.filters import filter_without_pushdown
from matchlake.scaling.joins import latest_per_key, lookup_join
from matchlake.scaling.scratch import materialize
from matchlake.schemas import MATCH_KEY, SIDES
from matchlake.sources.flat_files import FIELDS, FLAT_MATCH_KEY

NESTED, FLAT, NEITHER = "JSON", "CSV", "NONE"

# Columns specific to each detail type.
DETAIL_COLUMNS = {
    "goals": ("player", "minute_text"),
    "cards": ("player", "minute_text", "colour", "position", "shirt_number"),
    "stats": ("stat", "value"),
}


def join_flat_matches(bronze: DataFrame, flat_matches: DataFrame) -> DataFrame:
    """Return each match's latest delivery with the ``match_no`` of its last flat-file row, if any."""
    flat_keys = normalize_names(
        flat_matches.select(*MATCH_KEY, "line_no", "match_no"), *SIDES
    )
    latest_matches = dedup_matches(facts.fact_match(bronze)).select(
        *MATCH_KEY, "record_id"
    )
    return lookup_join(
        latest_matches,
        latest_per_key(flat_keys, MATCH_KEY, ["line_no"]).drop("line_no"),
        MATCH_KEY,
    )


def superseded_deliveries(bronze: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each delivery absent from the ``join_flat_matches`` output.

    The result is materialized so Spark knows its size and can avoid shuffling Bronze if it is small.
    """
    return materialize(
        bronze.select("record_id").join(matches, "record_id", "left_anti")
    )


def backfill_details(
    detail_type: str,
    matches: DataFrame,
    bronze: DataFrame,
    flat_details: DataFrame,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Return the detail rows of one type, each with its match, side and ``source``.

    ``matches`` is the output of ``join_flat_matches``. A match takes all its details from Bronze
    or, if it has none there, from the flat-file rows for its home and away clubs. The result of
    ``superseded_deliveries`` can be reused across detail types.
    """
    if superseded is None:
        superseded = superseded_deliveries(bronze, matches)
    columns = ("record_id", "is_home", *DETAIL_COLUMNS[detail_type])
    nested_details = _extract_nested_details(
        detail_type, lookup_join(bronze, superseded, ["record_id"], "left_anti")
    )
    ids_with_details = nested_details.select("record_id").distinct()
    matches_to_backfill = matches.filter("match_no IS NOT NULL").join(
        ids_with_details, "record_id", "left_anti"
    )
    candidates = normalize_names(
        flat_details.join(matches_to_backfill, list(FLAT_MATCH_KEY)), "club"
    )
    is_home = expr("CASE club WHEN home THEN true WHEN away THEN false END")
    backfill_rows = filter_without_pushdown(
        candidates.withColumn("is_home", is_home), "is_home IS NOT NULL"
    )
    details_by_source = {
        NESTED: nested_details,
        FLAT: _conform_flat_details(detail_type, backfill_rows),
    }
    return union_all(
        df.select(*columns, lit(source).alias("source"))
        for source, df in details_by_source.items()
    )


def detail_sources(matches: DataFrame, details: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``backfill_details`` source and home/away row counts per match and detail type."""
    expected_keys = matches.select(
        "record_id", explode(lit(list(details))).alias("kind")
    )
    detail_dfs = (
        df.select("record_id", lit(detail_type).alias("kind"), "source", "is_home")
        for detail_type, df in details.items()
    )
    grouped = union_all([expected_keys, *detail_dfs]).groupBy("record_id", "kind")
    return grouped.agg(
        when(count("source") == 0, NEITHER)
        .when(bool_or(col("source") == NESTED), NESTED)
        .otherwise(FLAT)
        .alias("source"),
        count_if("is_home").alias("home_entries"),
        expr("count_if(NOT is_home) AS away_entries"),
    )


def _extract_nested_details(detail_type: str, bronze: DataFrame) -> DataFrame:
    if detail_type != "stats":
        return (
            facts.fact_goal(bronze)
            if detail_type == "goals"
            else facts.fact_card(bronze)
        )
    value = expr("if(is_home, home_value, away_value)")
    return drop_blank(
        facts.explode_sides(facts.fact_stat(bronze)).withColumn("value", value), "value"
    )


def _conform_flat_details(detail_type: str, flat_details: DataFrame) -> DataFrame:
    """Conform flat-file rows to the schema and labels of the nested details."""
    if detail_type == "stats":
        map_args = ", ".join(
            f"'{STAT_NAMES[name]}', {name}" for name in FIELDS[detail_type][1:]
        )
        unpivoted = flat_details.selectExpr(
            "*", f"explode(map({map_args})) AS (stat, value)"
        )
        return drop_blank(unpivoted, "value")
    if detail_type == "cards":
        flat_details = flat_details.replace(
            {"yellow": labels.YELLOW, "red": labels.RED}, subset="colour"
        )
    return drop_blank(flat_details, "player")
