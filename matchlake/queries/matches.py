"""Match analytics: goal trends, goal timing, comebacks, red cards and statistics."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import match_flow, reports, scoring, statistics
from matchlake.queries.silver import (
    bronze,
    fact_goal,
    fact_match,
    fact_stat,
    read_repartitioned_bronze,
)


def season_goal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, goal count and goals per match for each season."""
    return scoring.season_goal_trend(fact_match(spark, data_dir))


def goal_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals per match as a series ordered by season, for plotting."""
    return reports.goal_trend_series(season_goal_trend(spark, data_dir))


def goal_minute_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per 15-minute bucket, excluding those recorded with stoppage time."""
    return scoring.goal_minute_histogram(fact_goal(spark, data_dir))


def goal_minute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 15-minute bucket's share of the goals in ``goal_minute_histogram``."""
    return reports.goal_minute_share(goal_minute_histogram(spark, data_dir))


def stoppage_goal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per 15-minute bucket, including stoppage time, per season and overall."""
    return scoring.stoppage_goal_histogram(fact_goal(spark, data_dir))


def comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each club won after falling behind, per season."""
    return match_flow.comebacks(read_repartitioned_bronze(spark, data_dir))


def red_card_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals scored and conceded before and after a red card, per season and side."""
    return match_flow.red_card_impact(bronze(spark, data_dir))


def stat_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home and away means of each statistic per season."""
    return statistics.stat_averages(fact_stat(spark, data_dir))


def stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower, median and upper quantiles of each statistic per season."""
    return statistics.stat_quantiles(fact_stat(spark, data_dir))


def club_stat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each club's mean statistics per season with those of the previous season."""
    return statistics.club_stat_profile(read_repartitioned_bronze(spark, data_dir))
