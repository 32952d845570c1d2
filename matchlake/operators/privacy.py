"""Pseudonymized tables for analysts who may access results but not names.

Tokens are deterministic, so the tables remain joinable. This is not anonymization: a round, date and
score can identify a real match. ``reidentification_risk`` measures that risk.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from matchlake.frames import create_small_df, union_all
from matchlake.functions.masking import NamePaths, masked, mask_json, salted_hash
from matchlake.functions.text import is_not_blank
from matchlake.operators.facts import club_results
from matchlake.schemas import SIDES
from matchlake.sources.match_json import MATCH_FIELDS

SALT_ENV_VAR = "MASKING_SALT"

_QUASI_IDENTIFIERS = ("season", "round_no", "match_date", "home_score", "away_score")

# Paths to the Bronze fields that contain personal names.
_PII_PATHS: NamePaths = {
    "coach": {side: {} for side in SIDES},
    "goals_player": {side: {"player": {}} for side in SIDES},
    "cards": {
        side: {"yellow": {"player": {}}, "red": {"player": {}}} for side in SIDES
    },
}


class MissingSalt(ValueError):
    """Raised when no masking salt is provided."""


def require_salt(salt: str | None = None) -> str:
    """Return ``salt``, reading it from the environment if None. Raise if it is missing or empty."""
    if salt is None:
        salt = os.environ.get(SALT_ENV_VAR)
    if not salt:
        raise MissingSalt(
            f"A masking salt is required: pass one or set {SALT_ENV_VAR}."
        )
    return salt


def pseudonymize_columns(
    df: DataFrame, *columns: str, salt: str | None = None
) -> DataFrame:
    """Replace the values in the given columns with salted hash tokens.

    The salt is passed as a scalar subquery. A literal would appear in every query plan and leak
    into error messages and event logs.
    """
    salt_df = create_small_df(df.sparkSession, [(require_salt(salt),)], "salt STRING")
    return df.withColumns(
        {column: salted_hash(column, salt_df.scalar()) for column in columns}
    )


def mask_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Mask the names in the given columns, keeping only their initials."""
    return df.withColumns({column: masked(column) for column in columns})


def mask_expired_names(bronze: DataFrame, first_unmasked_season: int) -> DataFrame:
    """Mask non-blank player and coach names in Bronze for seasons before ``first_unmasked_season``.

    Names in ``match_json`` are also masked if that column is present. Everything else is preserved,
    including unknown fields and null structs, arrays and elements.
    """
    is_expired = col("season") < first_unmasked_season
    masked_columns = {
        name: _mask_nested(col(name), bronze.schema[name].dataType, paths)
        for name, paths in _PII_PATHS.items()
    }
    if "match_json" in bronze.columns:
        paths = {
            key: _PII_PATHS[name]
            for key, name in MATCH_FIELDS.items()
            if name in _PII_PATHS
        }
        # Spark evaluates a Python UDF for every row, so pass it the JSON only for expired rows.
        masked_columns["match_json"] = mask_json(
            when(is_expired, col("match_json")), paths
        )
    return bronze.withColumns(
        {
            name: when(is_expired, value).otherwise(col(name))
            for name, value in masked_columns.items()
        }
    )


def protected_players(players: DataFrame, salt: str | None = None) -> DataFrame:
    """Pseudonymize the player dimension, keeping its processing time if present."""
    pseudonymized = mask_columns(
        pseudonymize_columns(players, "player_id", "club", salt=salt), "player"
    )
    allowed_columns = [
        "player_id AS player_token",
        "player AS masked_name",
        "club AS club_token",
    ]
    if "_processed_date" in players.columns:
        allowed_columns.append("_processed_date AS source_processed_at")
    return pseudonymized.selectExpr(*allowed_columns)


def protected_matches(matches: DataFrame, salt: str | None = None) -> DataFrame:
    """Pseudonymize the match fact table.

    The match key is also tokenized, since hashing candidate club pairs would reveal the clubs.
    """
    pseudonymized = pseudonymize_columns(matches, "match_id", "home", "away", salt=salt)
    return mask_columns(pseudonymized, "home_coach", "away_coach").selectExpr(
        "match_id AS match_token",
        "season",
        "round_no",
        "match_date",
        "home AS home_token",
        "away AS away_token",
        "home_score",
        "away_score",
        "home_coach AS home_coach_masked",
        "away_coach AS away_coach_masked",
    )


def protected_club_report(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate each club's results and player count using only the two protected tables."""
    sides = club_results(
        matches.withColumnsRenamed({"home_token": "home", "away_token": "away"})
    )
    results = sides.selectExpr("club AS club_token", "won", "goals_for")
    combined = union_all([results, players.select("club_token", "player_token")])
    club_totals = combined.groupBy("club_token").agg(
        expr("count(won) FILTER (WHERE club_token IS NOT NULL) AS played"),
        count_if("won").alias("wins"),
        zeroifnull(F.sum("goals_for")).alias("goals_for"),
        count_distinct("player_token").alias("players"),
    )
    return club_totals.filter("played > 0")


def reidentification_risk(matches: DataFrame) -> DataFrame:
    """Compute per-season k-anonymity metrics for protected matches, grouped by quasi-identifiers."""
    group_sizes = matches.groupBy(*_QUASI_IDENTIFIERS).agg(
        count_distinct("match_token").alias("size")
    )
    return group_sizes.groupBy("season").agg(
        count("*").alias("group_count"),
        F.sum("size").alias("matches"),
        expr("count_if(size = 1) AS singled_out"),
        expr("sum(if(size < 5, size, 0)) AS below_five"),
        F.max("size").alias("largest_group"),
    )


def _mask_nested(value: Column, data_type: DataType, paths: NamePaths) -> Column:
    """Recursively mask the non-blank names at ``paths`` in a nested column."""
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _mask_nested(element, data_type.elementType, paths)
        )
    if not paths:
        return when(is_not_blank(value), masked(value)).otherwise(value)
    masked_struct = value
    for field, subpaths in paths.items():
        masked_struct = masked_struct.withField(
            field, _mask_nested(value[field], data_type[field].dataType, subpaths)
        )
    return masked_struct
