"""Ratings, graph analytics and models that compare clubs beyond a single league table."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models.expected_goals import predict_goals
from matchlake.models.outcomes import predict_outcomes
from matchlake.models.styles import playing_styles
from matchlake.operators import networks, ratings, spellings
from matchlake.queries.silver import fact_match, read_repartitioned_bronze

# Later seasons are held out so that their predictions are out-of-sample.
LAST_TRAINING_SEASON = 2022


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating at the end of every season of its competition."""
    return ratings.elo_ratings(fact_match(spark, data_dir))


def club_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's PageRank in the win-loss graph across all competitions."""
    return networks.club_strength(fact_match(spark, data_dir))


def club_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph with clubs as nodes and matches as edges."""
    return networks.club_networks(fact_match(spark, data_dir))


def club_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a club name, including typos, to a canonical name."""
    return spellings.club_spelling_groups(fact_match(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for the held-out seasons."""
    return predict_outcomes(fact_match(spark, data_dir), LAST_TRAINING_SEASON)


def goals_from_stats_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected goals for each side in the held-out seasons."""
    return predict_goals(
        read_repartitioned_bronze(spark, data_dir), LAST_TRAINING_SEASON
    )


def playing_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster club seasons into four playing styles."""
    return playing_styles(read_repartitioned_bronze(spark, data_dir))
