"""Control totals computed from the stored layers, used to reconcile a build with its source."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from matchlake.frames import union_all
from matchlake.functions.masking import masked
from matchlake.functions.text import is_not_blank
from matchlake.operators.cleansing import NAME_LISTS
from matchlake.operators.facts import DRAW_POINTS, WIN_POINTS
from matchlake.plans.lake import LAYER_OF, PROTECTED, Lake
from matchlake.plans.layers import read_tables

_SILVER_KEY_COLUMNS = {
    "fact_match": "match_id",
    "fact_goal": "match_id",
    "fact_card": "match_id",
    "fact_stat": "match_id",
    "dim_club": "club_id",
    "dim_stadium": "stadium_id",
    "dim_player": "player_id",
}

# The additive measure to sum for each mart. Means are not additive.
_GOLD_TOTAL_COLUMNS = {
    "standings": "points",
    "home_away_performance": "points",
    "scorer_ranking": "goals",
    "season_goal_trend": "total_goals",
    "stat_averages": None,
    "cards_by_club": "yellow_cards + red_cards",
    "coach_performance": "points",
    "goal_minute_histogram": "goals",
}

# Token columns per protected table: the row's own token first, then its club tokens.
_TOKEN_COLUMNS = {
    "protected_players": ("player_token", "club_token"),
    "protected_matches": ("match_token", "home_token", "away_token"),
}

# SQL expressions for the arrays of player and coach names in each table that contains them.
_PERSON_NAME_EXPRS = {
    "matches": [expr for kind, expr in NAME_LISTS if kind in ("player", "coach")],
    "fact_match": ["array(home_coach, away_coach)"],
    "fact_goal": ["array(player)"],
    "fact_card": ["array(player)"],
    "dim_player": ["array(player)"],
    "scorer_ranking": ["array(player)"],
    "coach_performance": ["array(coach)"],
}

# Each check has two (table, aggregate) pairs that must be equal, with the source table first.
_RESULT_POINTS = (
    f"{WIN_POINTS} * count_if(NOT is_draw) + 2 * {DRAW_POINTS} * count_if(is_draw)"
)
_RECONCILIATION_CHECKS = {
    "fact_rows": (("matches", "count(*)"), ("fact_match", "count(*)")),
    "trend_matches": (
        ("fact_match", "count(*)"),
        ("season_goal_trend", "sum(matches)"),
    ),
    "table_matches": (("fact_match", "2 * count(*)"), ("standings", "sum(played)")),
    "table_points": (("fact_match", _RESULT_POINTS), ("standings", "sum(points)")),
    "side_points": (
        ("standings", "sum(points)"),
        ("home_away_performance", "sum(points)"),
    ),
    "scorer_goals": (("fact_goal", "count(*)"), ("scorer_ranking", "sum(goals)")),
    "club_cards": (
        ("fact_card", "count(*)"),
        ("cards_by_club", "sum(yellow_cards + red_cards)"),
    ),
}


def silver_control_totals(lake: Lake) -> DataFrame:
    """Return each Silver table's stage label, row count and distinct key count."""
    key_counts = {
        name: count_distinct(key) for name, key in _SILVER_KEY_COLUMNS.items()
    }
    return _compute_control_totals(lake, key_counts, "key_count")


def gold_control_totals(lake: Lake) -> DataFrame:
    """Return each mart's stage label, row count and control total."""
    totals = {
        name: F.expr(f"nvl(sum({measure}), 0)" if measure else "bigint(NULL)")
        for name, measure in _GOLD_TOTAL_COLUMNS.items()
    }
    return _compute_control_totals(lake, totals, "control_total")


def protected_control_totals(lake: Lake) -> DataFrame:
    """Count rows and distinct tokens per protected table. The smallest token fingerprints the salt."""
    return union_all(
        _token_control_totals(*table) for table in read_tables(lake, PROTECTED).items()
    )


def retention_control_totals(lake: Lake) -> DataFrame:
    """Count rows and masked, unmasked and distinct names in each table with personal names."""
    return union_all(
        _name_control_totals(*table)
        for table in read_tables(lake, _PERSON_NAME_EXPRS).items()
    )


def reconcile_layers(lake: Lake) -> DataFrame:
    """Check that the stored layers are consistent, as expected after a complete refresh.

    A failed check indicates a stale or partially written table. All metrics for a table are
    computed in a single scan.
    """
    exprs = defaultdict(list)
    for check, operands in _RECONCILIATION_CHECKS.items():
        for role, (name, aggregate) in zip(("expected", "actual"), operands):
            exprs[name].append(f"struct('{check}', '{role}', nvl({aggregate}, 0))")
    metrics = union_all(
        df.selectExpr(
            f"inline(array({', '.join(exprs[name])})) AS (check_name, role, figure)"
        )
        for name, df in read_tables(lake, exprs).items()
    )
    checks = (
        metrics.groupBy("check_name")
        .pivot("role", ["expected", "actual"])
        .max("figure")
    )
    return checks.withColumn("passed", F.expr("expected = actual"))


def _compute_control_totals(
    lake: Lake, metrics: Mapping[str, Column], metric_name: str
) -> DataFrame:
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            _verified_stage(f"{LAYER_OF[name]}_{name}").alias("stage"),
            count("*").alias("row_count"),
            metrics[name].alias(metric_name),
        )
        for name, df in read_tables(lake, metrics).items()
    )


def _verified_stage(label: str) -> Column:
    """Return ``label`` if every row's ``_stage`` equals it, otherwise null."""
    return F.expr(
        f"if(count_if(_stage IS DISTINCT FROM '{label}') = 0, '{label}', NULL)"
    )


def _token_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    exploded = df.select(
        posexplode(array(*_TOKEN_COLUMNS[table_name])).alias("place", "token")
    )
    token_counts = exploded.groupBy(F.expr("place = 0 AS own"), "token").count()
    return token_counts.selectExpr(
        f"'{table_name}' AS table_name",
        "nvl(sum(count) FILTER (WHERE own), 0) AS row_count",
        "count(token) FILTER (WHERE own) AS token_count",
        "count(token) FILTER (WHERE NOT own) AS club_token_count",
        "min(token) FILTER (WHERE own) AS smallest_token",
    )


def _name_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    arrays_sql = ", ".join(
        f"coalesce({expr}, array())" for expr in _PERSON_NAME_EXPRS[table_name]
    )
    exploded = df.selectExpr(f"posexplode(concat({arrays_sql})) AS (place, name)")
    name_counts = exploded.groupBy("name").agg(
        count("*").alias("uses"), F.expr("count_if(place = 0) AS rows")
    )
    is_masked = when(is_not_blank("name"), col("name") == masked("name"))
    return name_counts.withColumn("is_mask", is_masked).selectExpr(
        f"'{table_name}' AS table_name",
        "nvl(sum(rows), 0) AS row_count",
        "nvl(sum(uses) FILTER (WHERE is_mask), 0) AS masked_names",
        "nvl(sum(uses) FILTER (WHERE NOT is_mask), 0) AS clear_names",
        "count(is_mask) AS distinct_names",
    )
