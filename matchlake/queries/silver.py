"""Facts, dimensions and cleansed views derived directly from the Bronze table."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import cleansing, dimensions, facts
from matchlake.scaling.sizes import spread
from matchlake.sources.inputs import read_input


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested Bronze table, which has one row per delivery of a match."""
    return read_input(spark, data_dir, "raw_matches")


def read_repartitioned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze for parsing-heavy queries, repartitioning it across all cores if it is small."""
    return spread(bronze(spark, data_dir), "record_id")


def fact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per match delivery with its key, date, scores and winner."""
    return facts.fact_match(bronze(spark, data_dir))


def fact_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per goal with its scorer, minute, club, opponent and match key."""
    return facts.fact_goal(bronze(spark, data_dir))


def fact_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card with its player details, club, opponent and match key."""
    return facts.fact_card(bronze(spark, data_dir))


def fact_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match statistic with the home and away values as strings."""
    return facts.fact_stat(bronze(spark, data_dir))


def player_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events that name a player: the union of goals and cards."""
    return facts.player_events_from_bronze(bronze(spark, data_dir))


def dim_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the club dimension, with one keyed row per spelling."""
    return dimensions.dim_club(fact_match(spark, data_dir))


def dim_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stadium dimension, with one keyed row per spelling."""
    return dimensions.dim_stadium(fact_match(spark, data_dir))


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension, with one keyed row per player-club pair."""
    return dimensions.build_player_dimension(player_events(spark, data_dir))


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into one row per side with its coach, formation and result."""
    match_cols = ("record_id", "side", "competition", "season", "round_no")
    team_cols = ("club", "opponent", "coach", "formation")
    result_cols = ("goals_for", "goals_against", "points", "won", "drawn", "lost")
    return facts.match_sides(fact_match(spark, data_dir)).select(
        *match_cols, *team_cols, *result_cols
    )


def goals_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each goal with its match, player, club and stadium."""
    goals_df = fact_goal(spark, data_dir)
    matches_df = fact_match(spark, data_dir)
    players_df, clubs_df, stadiums_df = dimensions.build_all_dimensions(
        bronze(spark, data_dir)
    )
    return dimensions.enrich_goals(
        goals_df, matches_df, players_df, clubs_df, stadiums_df
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's match date as an ISO string, with and without assuming the 2000s."""
    standardized_df = cleansing.standardize_dates(bronze(spark, data_dir), "date_text")
    return standardized_df.select("record_id", "iso_date", "iso_date_hinted")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized uppercase form of every club, coach, stadium and player name."""
    return cleansing.name_spellings(bronze(spark, data_dir))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each statistics entry into integer and decimal values, or null if invalid."""
    exploded_df = read_repartitioned_bronze(spark, data_dir).selectExpr(
        "record_id", "posexplode(stats)"
    )
    raw_stats_df = exploded_df.selectExpr("record_id", "pos + 1 AS entry_no", "col.*")
    return cleansing.coerce_numbers(raw_stats_df, "home", "away").drop("home", "away")


def dedup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matches across club name spellings, keeping the latest delivery of each."""
    return cleansing.dedup_matches(
        facts.fact_match(read_repartitioned_bronze(spark, data_dir))
    )
