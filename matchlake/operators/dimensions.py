"""Build the Silver dimension tables and join goals to them.

A dimension has one row per spelling, but its key ignores case and surrounding spaces, so keys are
not unique. Apply ``dedup_dimension`` before joining to avoid duplicating fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, when

from matchlake.functions.keys import name_key, key_to_binary, player_key, key_to_hex
from matchlake.functions.text import is_not_blank
from matchlake.operators.facts import (
    DELIVERY_ORDER,
    explode_sides,
    player_events,
    side_events,
)
from matchlake.scaling.joins import latest_per_key, lookup_join
from matchlake.scaling.scratch import materialize


def dim_club(matches: DataFrame) -> DataFrame:
    """Return one row per spelling of a home or away club, including blanks and nulls."""
    clubs = matches.selectExpr("explode(array(home, away)) AS club").distinct()
    return clubs.select(name_key("club").alias("club_id"), "club")


def dim_stadium(matches: DataFrame) -> DataFrame:
    """Return one row per non-blank stadium spelling."""
    stadiums = matches.select("stadium").filter(is_not_blank("stadium")).distinct()
    return stadiums.select(name_key("stadium").alias("stadium_id"), "stadium")


def dim_player(goals: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per (player, club) pair with a goal or a card."""
    return build_player_dimension(player_events(goals, cards))


def build_player_dimension(events: DataFrame) -> DataFrame:
    """Build ``dim_player`` from a combined DataFrame of goals and cards."""
    players = events.select("player", "club").distinct()
    return players.select(
        player_key("player", "club").alias("player_id"), "player", "club"
    )


def build_all_dimensions(bronze: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the player, club and stadium dimensions in one Bronze scan; use when none is stored."""
    # Stadium is populated only on rows with a null player.
    names = side_events(explode_sides(bronze)).selectExpr(
        "player",
        "if(is_home, clubs.home, clubs.away) AS club",
        "if(player IS NULL, stadium, NULL) AS stadium",
    )
    deduped = materialize(names.distinct())
    sides = deduped.filter("player IS NULL").selectExpr(
        "club AS home", "club AS away", "stadium"
    )
    return (
        build_player_dimension(deduped.filter(is_not_blank("player"))),
        dim_club(sides),
        dim_stadium(sides),
    )


def dedup_dimension(dimension: DataFrame, name: str) -> DataFrame:
    """Deduplicate on ``<name>_id``, keeping the spelling in column ``name`` that sorts first."""
    # With plain min, Spark optimizes away the distinct of an unmaterialized dimension and hashes
    # every fact row.
    return dimension.groupBy(f"{name}_id").agg(min_by(name, name).alias(name))


def enrich_goals(
    goals: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    clubs: DataFrame,
    stadiums: DataFrame,
) -> DataFrame:
    """Enrich each goal with the latest delivery of its match and canonical dimension names.

    The inputs are fact and dimension tables with their hash keys. Matches are joined last because
    they are the widest input, and each dimension key is added only for its own join.
    """
    keys = {
        "player": player_key("written_player", "written_club"),
        "club": name_key("written_club"),
        "stadium": when(is_not_blank("written_stadium"), name_key("written_stadium")),
    }
    # Materializing gives Spark size statistics, so it broadcasts small tables before shuffling facts.
    lookups = {
        "player": _binary_key_lookup(players, "player"),
        "club": materialize(_binary_key_lookup(clubs, "club")),
        "stadium": materialize(_binary_key_lookup(stadiums, "stadium")),
    }

    def with_canonical_name(df: DataFrame, name: str) -> DataFrame:
        join_key = f"{name}_id"
        return lookup_join(
            df.withColumn(join_key, key_to_binary(keys[name])),
            lookups[name],
            [join_key],
        ).drop(join_key)

    renames = {name: f"written_{name}" for name in keys}
    match_id = key_to_binary("match_id").alias("match_id")
    match_cols = ("home_score", "away_score", "home_coach", "away_coach", "stadium")
    deliveries = matches.select(
        match_id, *DELIVERY_ORDER, *match_cols
    ).withColumnsRenamed(renames)
    enriched_matches = with_canonical_name(deliveries, "stadium")
    goal_cols = ("record_id", match_id, "is_home", "minute_text", "player", "club")
    enriched_goals = goals.select(*goal_cols).withColumnsRenamed(renames)
    enriched_goals = with_canonical_name(
        with_canonical_name(enriched_goals, "club"), "player"
    )
    latest_matches = latest_per_key(
        enriched_matches, ["match_id"], DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)
    return enriched_goals.join(latest_matches, "match_id", "left").select(
        "record_id",
        key_to_hex("match_id").alias("match_id"),
        "is_home",
        "minute_text",
        *(
            column
            for name, key in keys.items()
            for column in (key.alias(f"{name}_id"), name)
        ),
        expr("if(is_home, home_coach, away_coach) AS coach"),
        "home_score",
        "away_score",
    )


def _binary_key_lookup(dimension: DataFrame, name: str) -> DataFrame:
    return dedup_dimension(
        dimension.withColumn(f"{name}_id", key_to_binary(f"{name}_id")), name
    )
