"""Queries for league standings and club and coach performance."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import discipline, facts, history, reports, results
from matchlake.queries.silver import fact_card, fact_match, read_repartitioned_bronze


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each competition and season."""
    return results.standings(fact_match(spark, data_dir))


def clean_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings from played matches only, deduplicated and with normalized club names."""
    return results.clean_standings(
        facts.fact_match(read_repartitioned_bronze(spark, data_dir))
    )


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the standings after each round."""
    return results.standings_by_round(fact_match(spark, data_dir))


def all_time_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's cumulative points across seasons and its all-time rank."""
    return results.all_time_standings(fact_match(spark, data_dir))


def latest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clubs in each competition's latest season."""
    return reports.latest_standings(results.season_totals(fact_match(spark, data_dir)))


def champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-placed clubs for each competition and season, newest first."""
    return reports.champions(results.season_totals(fact_match(spark, data_dir)))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of titles per club, in descending order."""
    return reports.title_counts(results.season_totals(fact_match(spark, data_dir)))


def home_away_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's home and away points per season."""
    return results.home_away_performance(fact_match(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean share of available points won at home and away."""
    return reports.home_advantage(home_away_performance(spark, data_dir))


def coach_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coach's points per club and season."""
    return results.coach_performance(fact_match(spark, data_dir))


def formation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coach's results by formation."""
    return results.formation_performance(fact_match(spark, data_dir))


def coach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's coaching spells, along with the previous coach's results."""
    return history.coach_spells(fact_match(spark, data_dir))


def club_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's last five results and rest days before each match."""
    return history.club_form(fact_match(spark, data_dir))


def club_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's longest winning, unbeaten and winless streaks."""
    return history.club_streaks(fact_match(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of clubs that have played each other."""
    return results.head_to_head(fact_match(spark, data_dir))


def cards_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's yellow and red card counts per season."""
    return discipline.cards_by_club(fact_card(spark, data_dir))


def discipline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least carded clubs for each competition and season."""
    return discipline.discipline_ranking(
        fact_match(spark, data_dir), fact_card(spark, data_dir)
    )
