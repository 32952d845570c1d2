"""Scorer rankings, player counts, goal trends and goal-minute histograms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    nullifzero,
)

from matchlake.functions import minutes
from matchlake.functions.numbers import percent, rounded_ratio
from matchlake.scaling import windows
from matchlake.scaling.joins import lookup_join
from matchlake.schemas import LEAGUE

# An HLL sketch with 2**14 registers has a standard error of 0.8% and takes at most 8 KB.
_SKETCH_BITS = 14


def scorer_totals(goals: DataFrame, *keys: str) -> DataFrame:
    """Count goals by player, club and any additional grouping ``keys``."""
    return goals.groupBy(*keys, "player", "club").agg(count("*").alias("goals"))


def scorer_ranking(goals: DataFrame) -> DataFrame:
    """Rank all scorers by their goals for a club, with the number of matches they scored in."""
    return ranked_scorers(scorer_counts(goals))


def scorer_counts(goals: DataFrame, prior_goals: DataFrame | None = None) -> DataFrame:
    """Count goals per player and club, and matches scored in that ``prior_goals`` do not cover."""
    per_match = _scorer_totals_per_match(goals)
    is_new = lit(True)
    if prior_goals is not None:
        prior = _scorer_totals_per_match(prior_goals).withColumnRenamed(
            "goals", "earlier"
        )
        per_match = lookup_join(per_match, prior, prior.columns[:-1])
        is_new = isnull("earlier")
    return per_match.groupBy("player", "club").agg(
        F.sum("goals").alias("goals"), count_if(is_new).alias("matches_scored_in")
    )


def ranked_scorers(scorers: DataFrame) -> DataFrame:
    """Rank the output of ``scorer_counts`` to produce ``scorer_ranking``."""
    ranked = windows.dense_rank_by_count(scorers, [], "goals", "rank")
    return ranked.select("rank", *scorers.columns)


def season_scorers(goals: DataFrame) -> DataFrame:
    """Rank scorers per competition and season, with each scorer's share of the club's goals."""
    scorers = scorer_totals(goals, *LEAGUE)
    enriched = windows.with_group_aggregates(
        scorers, [*LEAGUE, "club"], {"club_goals": F.sum("goals")}
    )
    ranked = windows.dense_rank_by_count(enriched, LEAGUE, "goals", "rank")
    share = percent("goals", "club_goals").alias("club_share_pct")
    return ranked.select(*scorers.columns, share, "rank")


def player_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct player names by competition and season, by each separately, and overall.

    ``events`` is ``facts.player_events``. HLL sketches are built once at the finest grain and
    merged for the coarser levels, so player names are never shuffled.
    """
    sketches = events.groupBy(*LEAGUE).agg(
        count("*").alias("events"),
        hll_sketch_agg("player", _SKETCH_BITS).alias("sketch"),
    )
    level = lit(["competition_season", "competition", "season", "all"])[grouping_id()]
    cube = sketches.cube(*LEAGUE).agg(
        level.alias("level"),
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
    )
    return cube.select("level", *LEAGUE, "events", "players")


def season_goal_trend(matches: DataFrame) -> DataFrame:
    """Aggregate matches and goals per season. The mean covers only matches with both scores.

    Only a draw with a recorded score counts as a match without a winner.
    """
    return goal_trend(season_counts(matches))


def season_counts(matches: DataFrame) -> DataFrame:
    """Compute the measures of ``season_goal_trend`` that are additive across batches of matches."""
    match_goals = expr("bigint(home_score) + away_score")
    return matches.groupBy("season").agg(
        count("*").alias("matches"),
        F.sum(match_goals).alias("total_goals"),
        count(match_goals).alias("scored_matches"),
        expr("count_if(is_draw IS NOT TRUE)").alias("matches_with_winner"),
    )


def goal_trend(seasons: DataFrame) -> DataFrame:
    """Derive ``season_goal_trend`` from the output of ``season_counts``."""
    mean = rounded_ratio(col("total_goals"), nullifzero("scored_matches")).alias(
        "mean_goals"
    )
    return seasons.select(
        "season", "matches", "total_goals", mean, "matches_with_winner"
    )


def goal_minute_histogram(goals: DataFrame) -> DataFrame:
    """Count goals per 15-minute bucket, parsing all digits of the minute text as one number.

    This puts added-time goals out of range; use ``stoppage_goal_histogram`` to include them.
    """
    bucket = minutes.minute_bucket(col("minute")).alias("bucket")
    parsed = _count_by_minute_text(goals).withColumn(
        "minute", minutes.parse_digits_as_minute("minute_text")
    )
    return (
        parsed.groupBy(bucket).agg(_sum_goals_with_minute()).filter("goals IS NOT NULL")
    )


def stoppage_goal_histogram(goals: DataFrame) -> DataFrame:
    """Count goals per 15-minute bucket including added time, by season and overall (null season)."""
    parsed = _count_by_minute_text(goals, "season").withColumns(
        {
            "minute": minutes.parse_minute("minute_text"),
            "added": minutes.parse_added_time("minute_text"),
        }
    )
    bucketed = parsed.withColumn(
        "bucket", minutes.minute_bucket(col("minute"), col("added"))
    )
    grouped = bucketed.groupingSets(
        [["season", "bucket"], ["bucket"]], "season", "bucket"
    )
    counts = grouped.agg(
        _sum_goals_with_minute(),
        expr("sum(if(added > 0, count, 0)) AS added_time_goals"),
    )
    season_goals = F.sum("goals").over(Window.partitionBy("season"))
    share = percent("goals", season_goals)
    return counts.filter("goals IS NOT NULL").withColumn("share_pct", share)


def _scorer_totals_per_match(goals: DataFrame) -> DataFrame:
    """Compute ``scorer_totals`` per match. Season is part of the match key, so the grain is the same.

    A club's season repeats the same few names and keys. Partitioning by season and club compresses
    well and lets most of a scorer's matches be aggregated locally instead of being shuffled again.
    """
    return scorer_totals(goals.repartition("season", "club"), "season", "match_id")


def _count_by_minute_text(goals: DataFrame, *keys: str) -> DataFrame:
    """Count goals per distinct minute text, so each value is parsed only once."""
    return goals.groupBy(*keys, "minute_text").count()


def _sum_goals_with_minute() -> Column:
    """Sum goals with a non-null minute. A separate filter would be pushed down to every goal row."""
    return expr("sum(count) FILTER (WHERE minute IS NOT NULL) AS goals")
