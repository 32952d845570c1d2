"""Optional cleansing steps: normalize names, parse dates and numbers, and deduplicate matches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit

from matchlake.functions.dates import DAY_FIRST_PATTERN, day_first_date
from matchlake.functions.numbers import lenient_number, parse_integer
from matchlake.functions.text import fold_name, is_not_blank, stripped_match
from matchlake.operators.facts import DELIVERY_ORDER
from matchlake.scaling.joins import latest_per_key
from matchlake.schemas import MATCH_KEY

# Pairs of entity type and the SQL expression for an array of its names in a Bronze match.
NAME_LISTS = (
    ("club", "array(clubs.home, clubs.away)"),
    ("coach", "array(coach.home, coach.away)"),
    ("stadium", "array(stadium)"),
    ("player", "goals_player.home.player"),
    ("player", "goals_player.away.player"),
    ("player", "cards.home.yellow.player"),
    ("player", "cards.home.red.player"),
    ("player", "cards.away.yellow.player"),
    ("player", "cards.away.red.player"),
)


def drop_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null, empty or only spaces."""
    for column in columns:
        df = df.filter(is_not_blank(column))
    return df


def normalize_names(df: DataFrame, *columns: str) -> DataFrame:
    """Replace the names in the given columns with their normalized uppercase form."""
    return df.withColumns({column: fold_name(col(column)) for column in columns})


def add_stage_metadata(
    df: DataFrame, stage: str, processed_at: datetime | None = None
) -> DataFrame:
    """Add the stage name and processing timestamp, which defaults to the query execution time."""
    timestamp = current_timestamp() if processed_at is None else lit(processed_at)
    return df.withColumns({"_stage": lit(stage), "_processed_date": timestamp})


def standardize_dates(df: DataFrame, column: str) -> DataFrame:
    """Add the day-first date in ``column`` as ISO strings, ignoring surrounding whitespace.

    ``iso_date`` parses the years 69 to 99 as 19xx. ``iso_date_hinted`` is for sources known to be
    recent, and parses every two-digit year as 20xx.
    """
    date_text = col("_date_text")
    date_cols = {
        "iso_date": day_first_date(date_text).cast("string"),
        "iso_date_hinted": day_first_date(date_text, pivot=100).cast("string"),
    }
    stripped = df.withColumn("_date_text", stripped_match(column, DAY_FIRST_PATTERN))
    return stripped.withColumns(date_cols).drop("_date_text")


def coerce_numbers(df: DataFrame, *columns: str) -> DataFrame:
    """Parse each string column into new integer (``*_int``) and decimal (``*_number``) columns."""
    int_cols = {f"{column}_int": parse_integer(column) for column in columns}
    number_cols = {f"{column}_number": lenient_number(column) for column in columns}
    return df.withColumns(int_cols | number_cols)


def name_spellings(bronze: DataFrame) -> DataFrame:
    """Return each club, coach, stadium and player spelling with its normalized form and count.

    Names are aggregated first, so each distinct spelling is normalized only once.
    """
    structs_sql = ", ".join(
        f"struct('{kind}' AS kind, {expr} AS names)" for kind, expr in NAME_LISTS
    )
    names = bronze.selectExpr(f"inline(array({structs_sql}))").selectExpr(
        "kind", "explode(names) AS raw_name"
    )
    spellings = names.filter("raw_name IS NOT NULL").groupBy("kind", "raw_name")
    return spellings.agg(
        fold_name(col("raw_name")).alias("normalized"), count("*").alias("occurrences")
    )


def dedup_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches after normalizing club names, keeping the latest delivery of each."""
    value_cols = ("record_id", "home_score", "away_score", "ingested_at")
    normalized = normalize_names(
        matches.select(*MATCH_KEY, *value_cols), "home", "away"
    )
    latest = latest_per_key(
        normalized, MATCH_KEY, DELIVERY_ORDER, count("*").alias("deliveries")
    )
    return latest.select(*MATCH_KEY, *value_cols, "deliveries")
