"""League tables and other result aggregates, built from the match fact table.

Duplicate records are counted, and a match without a score counts as played for no points. For
stricter tables, apply ``dedup_matches`` or ``filter_played_matches`` first.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lag, lead

from matchlake.functions.numbers import percent, rounded_ratio
from matchlake.operators.cleansing import dedup_matches, drop_blank
from matchlake.operators.facts import (
    DRAW_POINTS,
    WIN_POINTS,
    club_results,
    is_played_match,
    match_sides,
    filter_played_matches,
)
from matchlake.scaling import windows
from matchlake.scaling.filters import filter_without_pushdown
from matchlake.scaling.joins import lookup_join
from matchlake.schemas import LEAGUE

# Ranking columns in priority order, all sorted descending.
TIE_BREAKS = ("points", "wins", "goal_diff", "goals_for")

_POINTS_COLUMNS = ("points", "played", "points_pct")


@dataclass(frozen=True)
class StandingsRules:
    """Points and tie-break rules, which vary by league and era."""

    win_points: int = WIN_POINTS
    draw_points: int = DRAW_POINTS
    tie_breaks: tuple[str, ...] = TIE_BREAKS


def aggregate_totals(
    sides: DataFrame, *keys: str, rules: StandingsRules = StandingsRules()
) -> DataFrame:
    """Aggregate match sides into counts and points by ``keys``. Spark prunes unused aggregates."""
    return with_points_metrics(aggregate_counts(sides, *keys), rules)


def aggregate_counts(sides: DataFrame, *keys: str) -> DataFrame:
    """Compute the measures of ``aggregate_totals`` that are additive across batches of matches."""
    return sides.groupBy(*keys).agg(
        count("*").alias("played"),
        count_if("won").alias("wins"),
        count_if("drawn").alias("draws"),
        count_if("lost").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )


def with_points_metrics(
    counts: DataFrame, rules: StandingsRules = StandingsRules()
) -> DataFrame:
    """Add points, goal difference and points percentage to the output of ``aggregate_counts``."""
    points = col("wins") * rules.win_points + col("draws") * rules.draw_points
    num_keys = counts.columns.index("played")
    return counts.select(
        *counts.columns[:num_keys],
        points.alias("points"),
        *counts.columns[num_keys:],
        expr("goals_for - goals_against AS goal_diff"),
        rounded_ratio(points * 100, col("played") * rules.win_points).alias(
            "points_pct"
        ),
    )


def performance(counts: DataFrame) -> DataFrame:
    """Return points, matches played and points percentage for each ``aggregate_counts`` group."""
    return with_points_metrics(counts).select(
        *counts.columns[: counts.columns.index("played")], *_POINTS_COLUMNS
    )


def season_totals(
    matches: DataFrame, rules: StandingsRules = StandingsRules()
) -> DataFrame:
    """Compute each club's unranked totals per competition and season."""
    return aggregate_totals(club_results(matches), *LEAGUE, "club", rules=rules)


def standings(
    matches: DataFrame, rules: StandingsRules = StandingsRules()
) -> DataFrame:
    """Build the league table for every competition and season. Fully tied clubs share a rank."""
    return league_tables(season_totals(matches, rules), rules)


def league_tables(
    totals: DataFrame, rules: StandingsRules = StandingsRules()
) -> DataFrame:
    """Rank the output of ``season_totals`` to produce ``standings``."""
    ranked = windows.dense_rank(totals, LEAGUE, rules.tie_breaks, "rank")
    return ranked.select(*LEAGUE, "rank", *totals.columns[len(LEAGUE) :])


def clean_standings(matches: DataFrame) -> DataFrame:
    """Build league tables from deduplicated played matches, merging club spelling variants."""
    # Name normalization is expensive, so the filter on its output must not be pushed below it.
    played = filter_without_pushdown(dedup_matches(matches), is_played_match())
    metrics = (
        "points",
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
    )
    return standings(played).select(*LEAGUE, "club", "rank", *metrics)


def home_away_performance(matches: DataFrame) -> DataFrame:
    """Compute each club's home and away points and share of possible points per season."""
    return performance(
        aggregate_counts(club_results(matches), "season", "club", "side")
    )


def coach_performance(matches: DataFrame) -> DataFrame:
    """Compute each named coach's points and share of possible points per club and season."""
    return performance(coach_counts(matches))


def coach_counts(matches: DataFrame) -> DataFrame:
    """Compute ``aggregate_counts`` per season, club and coach, excluding blank coach names."""
    return aggregate_counts(
        drop_blank(match_sides(matches), "coach"), "season", "club", "coach"
    )


def formation_performance(matches: DataFrame) -> DataFrame:
    """Compute each coach's results per formation and the share of their matches that used it."""
    keys = ("coach", "formation")
    totals = aggregate_totals(drop_blank(match_sides(matches), *keys), *keys).select(
        *keys, "played", "wins", "draws", "losses", "points", "points_pct"
    )
    enriched = windows.with_group_aggregates(
        totals, ["coach"], {"career": F.sum("played")}
    )
    return enriched.select(
        *totals.columns, percent("played", "career").alias("usage_pct")
    )


def all_time_standings(matches: DataFrame) -> DataFrame:
    """Compute each club's running totals by season and its all-time rank in the competition."""
    # A club has one row per season here, so partitions are small enough for a regular window.
    club_window = Window.partitionBy("competition", "club")
    running_window = club_window.orderBy("season")
    history = season_totals(matches).select(
        "competition",
        "club",
        "season",
        "points",
        "played",
        F.sum("points").over(running_window).alias("running_points"),
        F.sum("played").over(running_window).alias("running_played"),
        count("*").over(running_window).alias("seasons_so_far"),
        F.sum("points").over(club_window).alias("all_points"),
    )
    ranked = windows.dense_rank(
        history, ["competition"], ["all_points"], "all_time_rank"
    )
    return ranked.drop("all_points")


def standings_by_round(matches: DataFrame) -> DataFrame:
    """Build the standings after every round of played matches, with each club's previous rank.

    A club appears from its first match onward. Its totals are forward-filled through rounds in
    which it does not play.
    """
    metrics = ("points", "played", "wins", "goal_diff", "goals_for")
    played = filter_played_matches(matches)
    # A club has one row per round here, so partitions are small enough for a regular window.
    club_window = Window.partitionBy(*LEAGUE, "club").orderBy("round_no")
    running_totals = aggregate_totals(
        club_results(played), *LEAGUE, "club", "round_no"
    ).select(
        *LEAGUE,
        "club",
        col("round_no").alias("since"),
        lead("round_no").over(club_window).alias("until"),
        *(F.sum(metric).over(club_window).alias(metric) for metric in metrics),
    )
    calendars = played.groupBy(*LEAGUE).agg(collect_set("round_no").alias("calendar"))
    round_totals = lookup_join(running_totals, calendars, LEAGUE).selectExpr(
        *LEAGUE,
        "explode(filter(calendar, r -> r >= since AND (until IS NULL OR r < until))) AS round_no",
        "club",
        *metrics,
    )
    ranked = windows.dense_rank(round_totals, [*LEAGUE, "round_no"], TIE_BREAKS, "rank")
    previous_rank = lag("rank").over(club_window).alias("previous_rank")
    return ranked.select(*LEAGUE, "round_no", "club", "rank", previous_rank, *metrics)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the all-time record of each pair of opponents. Club A's name sorts first."""
    matchups = club_results(filter_played_matches(matches)).filter("club < opponent")
    return matchups.groupBy(
        col("club").alias("club_a"), col("opponent").alias("club_b")
    ).agg(
        count("*").alias("played"),
        count_if("won").alias("wins_a"),
        count_if("drawn").alias("draws"),
        count_if("lost").alias("wins_b"),
        F.sum("goals_for").alias("goals_a"),
        F.sum("goals_against").alias("goals_b"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        expr("max(abs(bigint(goals_for) - goals_against))").alias("largest_margin"),
    )
