"""Pseudonymized views. The salt comes from the environment variable ``MASKING_SALT``."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import privacy
from matchlake.queries.silver import dim_player, fact_match


def protected_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with the player and club tokenized and the name masked to its initial."""
    return privacy.protected_players(dim_player(spark, data_dir))


def protected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match results with the match and clubs tokenized and the coaches masked."""
    return privacy.protected_matches(fact_match(spark, data_dir))


def protected_club_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each club's results and squad size using only pseudonymized data."""
    matches_df = protected_matches(spark, data_dir)
    players_df = protected_players(spark, data_dir)
    return privacy.protected_club_report(matches_df, players_df)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pseudonymized matches still identifiable by round, date and score, per season."""
    return privacy.reidentification_risk(protected_matches(spark, data_dir))
