"""Metrics derived from minute-by-minute match timelines.

A Bronze row already holds all goals and cards for its match, so each timeline is reconstructed
within a single row. Only the per-season aggregates are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    expr,
    size,
    transform,
    when,
)

from matchlake.functions.minutes import match_clock
from matchlake.functions.nested import card_minutes, goal_minutes
from matchlake.operators.facts import club_results, side_label, with_date_and_scores
from matchlake.schemas import SIDES


def comebacks(bronze: DataFrame) -> DataFrame:
    """Summarize, per season and club, the matches in which it trailed and the points it recovered.

    Includes only matches whose goal lists agree with the score and whose goal minutes all parse.
    """
    matches = with_date_and_scores(bronze).select(
        "season", "clubs.*", "home_score", "away_score", "goals_player"
    )
    sides = _with_scored_and_conceded(club_results(_with_goal_clocks(matches)))
    has_complete_timeline = expr(
        """size(scored) = goals_for AND size(conceded) = goals_against
           AND forall(concat(scored.minute, conceded.minute), minute -> minute IS NOT NULL)"""
    )
    with_deficit = sides.withColumn(
        "deficit", when(has_complete_timeline, _largest_deficit())
    )
    club_totals = with_deficit.groupBy("season", "club").agg(
        expr("count_if(deficit > 0) AS trailed"),
        expr("count_if(deficit > 0 AND won) AS comeback_wins"),
        expr("count_if(deficit > 0 AND drawn) AS comeback_draws"),
        expr("sum(if(deficit > 0, points, 0)) AS points_recovered"),
        expr("max(if(deficit > 0 AND won, bigint(deficit), 0)) AS largest_deficit"),
    )
    return club_totals.filter("trailed > 0")


def red_card_impact(bronze: DataFrame) -> DataFrame:
    """Count goals before and after a side's first red card, in matches where only that side had one."""
    red_card_matches = bronze.filter(
        "size(cards.home.red) > 0 OR size(cards.away.red) > 0"
    )
    first_red_clocks = {
        f"{side}_red": array_min(
            _filter_valid_clocks(_parse_clocks(card_minutes(col(f"cards.{side}.red"))))
        )
        for side in SIDES
    }
    red_card_sides = red_card_matches.withColumns(first_red_clocks).selectExpr(
        "season",
        "goals_player",
        """inline(if(isnull(home_red) != isnull(away_red),
                     array(struct(isnull(away_red) AS is_home, nvl(home_red, away_red) AS red)),
                     NULL))""",
    )
    sides = _with_scored_and_conceded(_with_goal_clocks(red_card_sides))
    red_clock = col("red")
    period_predicates = {
        "before": lambda clock: clock <= red_clock,
        "after": lambda clock: clock > red_clock,
    }
    return sides.groupBy("season", side_label().alias("side")).agg(
        count("*").alias("matches"),
        avg("red.minute").alias("mean_red_minute"),
        *(
            F.sum(
                size(F.filter(_filter_valid_clocks(col(goals_col)), predicate))
            ).alias(f"{goals_col}_{period}")
            for period, predicate in period_predicates.items()
            for goals_col in ("scored", "conceded")
        ),
    )


def _largest_deficit() -> Column:
    """Compute the maximum running goal deficit.

    Goals scored sort before simultaneous goals conceded, so ties alone never create a deficit.
    """
    deficit_deltas = """sort_array(concat(transform(scored, clock -> struct(clock, -1 AS step)),
                                 transform(conceded, clock -> struct(clock, 1 AS step)))).step"""
    return expr(
        f"""aggregate({deficit_deltas}, struct(0 AS now, 0 AS worst), (gap, step) ->
                struct(gap.now + step AS now, greatest(gap.worst, gap.now + step) AS worst)
            ).worst"""
    )


def _with_goal_clocks(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {
            f"{side}_goals": _parse_clocks(goal_minutes(col(f"goals_player.{side}")))
            for side in SIDES
        }
    )


def _with_scored_and_conceded(sides: DataFrame) -> DataFrame:
    return sides.selectExpr(
        "*",
        "if(is_home, home_goals, away_goals) AS scored",
        "if(is_home, away_goals, home_goals) AS conceded",
    )


def _parse_clocks(minute_texts: Column) -> Column:
    return transform(minute_texts, lambda text: match_clock(text))


def _filter_valid_clocks(clocks: Column) -> Column:
    return F.filter(clocks, lambda clock: clock["minute"].isNotNull())
