"""Dashboard queries over the Gold marts.

Top-N-per-group queries use rank filters, which Spark applies within each task before the shuffle,
so only the top rows of a very large competition end up in a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    rank,
)

from matchlake.frames import union_all
from matchlake.functions.numbers import percent
from matchlake.operators.results import TIE_BREAKS
from matchlake.schemas import LEAGUE


def champions(records: DataFrame) -> DataFrame:
    """Return the leaders of every competition and season, finished or not, latest season first.

    ``records`` is the standings mart or the unranked ``season_totals``.
    """
    leaders = _league_leaders(records).select(*LEAGUE, "club", "points", "played")
    return leaders.orderBy(desc("season"), "competition", "club")


def title_counts(records: DataFrame) -> DataFrame:
    """Count each club's first places, most titles first. Fully tied clubs each get a title."""
    by_club = _league_leaders(records).filter("club IS NOT NULL").groupBy("club")
    return by_club.agg(count("*").alias("titles")).orderBy(desc("titles"), "club")


def latest_standings(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top clubs in each competition's latest season, breaking full ties by name."""
    window = Window.partitionBy("competition")
    order = [desc("season"), *_standings_order()]
    row_number = F.row_number().over(window.orderBy(*order, asc_nulls_last("club")))
    top = records.withColumn("place", row_number).filter(col("place") <= top_n)
    ranked = top.withColumns(
        {
            "rank": dense_rank().over(window.orderBy(*order)),
            "latest_season": F.max("season").over(window),
        }
    )
    metrics = ("points", "played", "wins", "draws", "losses", "goal_diff", "points_pct")
    return ranked.filter("season = latest_season").select(
        *LEAGUE, "place", "rank", "club", *metrics
    )


def top_scorers(scorers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the (player, club) pairs with the most goals, breaking ties by name."""
    order = [desc("goals"), asc_nulls_last("player"), asc_nulls_last("club")]
    top = scorers.select("player", "club", "goals").orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")


def home_advantage(performance: DataFrame) -> DataFrame:
    """Compute the mean home and away points percentage, weighting each club season equally."""
    basis_points = F.round(col("points_pct") * 100).cast("bigint")
    return performance.groupBy("side").agg(
        (F.sum(basis_points) / (count("*") * 100)).alias("mean_points_pct"),
        count("*").alias("club_seasons"),
    )


def goal_minute_share(histogram: DataFrame) -> DataFrame:
    """Compute each 15-minute bucket's share of all goals. The window spans at most seven rows."""
    total_goals = F.sum("goals").over(Window.partitionBy())
    return histogram.select(
        "bucket", "goals", percent("goals", total_goals).alias("share_pct")
    )


def goal_trend_series(trend: DataFrame) -> DataFrame:
    """Return mean goals per match, ordered by season."""
    return trend.select("season", "mean_goals").orderBy("season")


def dashboard_panels(
    standings: DataFrame,
    performance: DataFrame,
    scorers: DataFrame,
    trend: DataFrame,
    histogram: DataFrame,
) -> DataFrame:
    """Return the data for all six dashboard panels as (panel, scope, label, value) rows."""
    return union_all(
        [
            _build_panel(
                "goal_trend", goal_trend_series(trend), "season", "mean_goals"
            ),
            _build_panel(
                "scorers", top_scorers(scorers), "player", "goals", scope="club"
            ),
            _build_panel("titles", title_counts(standings), "club", "titles"),
            _build_panel(
                "minutes", goal_minute_share(histogram), "bucket", "share_pct"
            ),
            _build_panel(
                "sides", home_advantage(performance), "side", "mean_points_pct"
            ),
            _build_panel(
                "table",
                latest_standings(standings),
                "club",
                "points",
                scope="competition",
            ),
        ]
    )


def _build_panel(
    name: str, df: DataFrame, label: str, value: str, scope: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS panel",
        f"string({scope}) AS scope",
        f"string({label}) AS label",
        f"double({value}) AS value",
    )


def _league_leaders(records: DataFrame) -> DataFrame:
    window = Window.partitionBy(*LEAGUE).orderBy(*_standings_order())
    return records.withColumn("rank", rank().over(window)).filter("rank = 1")


def _standings_order() -> list[Column]:
    return [desc_nulls_last(column) for column in TIE_BREAKS]
