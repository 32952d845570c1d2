"""Scorer rankings, player careers and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import history, identity, reports, scoring
from matchlake.queries.silver import fact_goal, player_events


def scorer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scorers by their goals for a club."""
    return scoring.scorer_ranking(fact_goal(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten player-club pairs with the most goals."""
    return reports.top_scorers(scoring.scorer_totals(fact_goal(spark, data_dir)))


def season_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorer leaderboard for each competition and season."""
    return scoring.season_scorers(fact_goal(spark, data_dir))


def player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered club history for each player name, flagging the latest club."""
    return history.player_club_history(player_events(spark, data_dir))


def approx_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player names with a goal or card, per competition, season and overall."""
    return scoring.player_counts(player_events(spark, data_dir))


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw combination of name, club and season to a canonical player ID."""
    return identity.resolve_players(player_events(spark, data_dir))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the seasons, clubs, goals and cards of each resolved player."""
    return identity.player_careers(player_identity_resolution(spark, data_dir))
