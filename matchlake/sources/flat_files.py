"""Flat-file source: four CSV files per season, named ``COMPETITION-YYYY-KIND.csv``.

The parsers take a DataFrame of ``file_name``, ``line_no`` and ``line``. Line 1 is the header.
``match_no`` is assigned by the source and is the join key across a season's four files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    from_csv,
    lit,
    regexp_extract,
    regexp_substr,
    when,
)

from matchlake.frames import union_all
from matchlake.functions.dates import day_first_date
from matchlake.functions.numbers import score

# Leading fields common to all files, followed by the fields specific to each file kind.
NUMERIC_FIELDS = ("match_no", "round_no")
FIELDS = {
    "matches": (
        "date_text",
        "hour_text",
        "home",
        "away",
        "home_score",
        "away_score",
        "stadium",
    ),
    "goals": ("club", "player", "minute_text"),
    "cards": ("club", "colour", "player", "shirt_number", "position", "minute_text"),
    "stats": (
        "club",
        "shots",
        "shots_on_target",
        "possession",
        "passes",
        "fouls",
        "corners",
    ),
}

FLAT_MATCH_KEY = ("competition", "season", "match_no")

_FILE_NAME_PATTERN = r"(?s)^(.*)-([0-9]{4})-[a-z]+\.csv\z"
_NUMBER_PATTERN = r'(?:[0-9]{1,18}|"[0-9]{1,18}")'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def parse_flat_lines(lines_df: DataFrame, kind: str) -> DataFrame:
    """Parse the well-formed lines of one file kind and add lineage. Empty fields become null.

    Match dates and scores are typed; detail fields remain strings, as in the Silver fact tables.
    """
    schema = ", ".join(f"{name} STRING" for name in NUMERIC_FIELDS + FIELDS[kind])
    valid_df = lines_df.filter(_is_data_line(kind) & _is_well_formed(kind))
    parsed_df = valid_df.withColumn(
        "fields", from_csv("line", schema, {"escape": '"'})
    ).select(
        "file_name",
        "line_no",
        regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("competition"),
        regexp_extract("file_name", _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("season"),
        *(
            expr(f"try_cast(fields.{name} AS bigint) AS {name}")
            for name in NUMERIC_FIELDS
        ),
        *(f"fields.{name}" for name in FIELDS[kind]),
        current_timestamp().alias("ingested_at"),
    )
    if kind != "matches":
        return parsed_df
    parsers = {"date_text": day_first_date, "home_score": score, "away_score": score}
    typed_df = parsed_df.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
    return typed_df.withColumnRenamed("date_text", "match_date")


def malformed_lines(lines_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the non-header lines of the given file kinds that ``parse_flat_lines`` rejects."""
    malformed_kind = coalesce(
        *(when(_is_data_line(kind) & ~_is_well_formed(kind), kind) for kind in kinds)
    )
    return lines_df.withColumn("kind", malformed_kind).filter("kind IS NOT NULL")


def details_per_match(
    matches: DataFrame, goals: DataFrame, cards: DataFrame, stats: DataFrame
) -> DataFrame:
    """Aggregate goals, cards and stats per match key, and flag whether the match record exists."""
    combined_df = union_all(
        [
            matches.selectExpr(*FLAT_MATCH_KEY, "'matches' AS kind"),
            goals.selectExpr(*FLAT_MATCH_KEY, "'goals' AS kind"),
            cards.selectExpr(*FLAT_MATCH_KEY, "'cards' AS kind", "colour"),
            stats.selectExpr(*FLAT_MATCH_KEY, "'stats' AS kind", "shots"),
        ]
    )
    shots = regexp_substr("shots", lit(r"^[0-9]{1,9}\z")).cast("bigint")
    aggregates_df = combined_df.groupBy(*FLAT_MATCH_KEY).agg(
        expr("count_if(kind = 'goals') AS goals"),
        expr("count_if(colour = 'yellow') AS yellow_cards"),
        expr("count_if(colour = 'red') AS red_cards"),
        expr("count_if(kind = 'stats') AS stat_rows"),
        F.sum(shots).alias("shots"),
        expr("bool_or(kind = 'matches') AS has_match"),
        expr("bool_or(kind != 'matches') AS has_details"),
    )
    return aggregates_df.filter("has_details").drop("has_details")


def _is_data_line(kind: str) -> Column:
    return (col("line_no") > 1) & col("file_name").rlike(rf"-[0-9]{{4}}-{kind}\.csv\z")


def _is_well_formed(kind: str) -> Column:
    """Check CSV syntax up front, as Spark's parser tolerates unclosed quotes and missing fields."""
    return col("line").rlike(
        rf"^{_NUMBER_PATTERN},{_NUMBER_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS[kind])}}}\z"
    )
