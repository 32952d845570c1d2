"""Flatten nested Bronze matches into Silver fact tables: matches, goals, cards and statistics.

Each table takes one scan and no shuffle. Nothing is deduplicated or normalized here: every delivery
of a match is kept as received. See ``operators.cleansing`` for the cleansed view.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from matchlake import labels
from matchlake.functions.dates import day_first_date
from matchlake.functions.keys import match_key
from matchlake.functions.numbers import score
from matchlake.functions.text import is_not_blank

WIN_POINTS = 3
DRAW_POINTS = 1

# Sort columns that determine the latest delivery of a match.
DELIVERY_ORDER = ("ingested_at", "record_id")

_MATCH_COLUMNS = (
    "record_id",
    "match_id",
    "competition",
    "season",
    "round_no",
    "match_date",
)
_EVENT_COLUMNS = (*_MATCH_COLUMNS, "club", "opponent", "is_home", "player")


def fact_match(bronze: DataFrame) -> DataFrame:
    """Return one typed row per delivery. ``winner`` is the draw label if either score is null."""
    return _with_match_id(bronze).selectExpr(
        *_MATCH_COLUMNS,
        "hour_text",
        "clubs.home AS home",
        "clubs.away AS away",
        "home_score",
        "away_score",
        f"""CASE WHEN home_score > away_score THEN clubs.home
                 WHEN home_score < away_score THEN clubs.away
                 ELSE '{labels.DRAW}' END AS winner""",
        "home_score = away_score AS is_draw",
        "stadium",
        "coach.home AS home_coach",
        "coach.away AS away_coach",
        "formation.home AS home_formation",
        "formation.away AS away_formation",
        "source_file",
        "ingested_at",
    )


def fact_goal(bronze: DataFrame) -> DataFrame:
    """Return one row per listed goal with a non-blank scorer. Both sides share the match key."""
    scorers = _sides_with_match_id(bronze).selectExpr(
        "*", "inline(if(is_home, goals_player.home, goals_player.away))"
    )
    valid_scorers = scorers.filter(is_not_blank("player"))
    return valid_scorers.selectExpr(*_EVENT_COLUMNS, "explode(gols) AS minute_text")


def fact_card(bronze: DataFrame) -> DataFrame:
    """Return one row per yellow or red card with a non-blank player."""
    card_arrays = _sides_with_match_id(bronze).selectExpr(
        "*",
        f"""inline(array(
                struct('{labels.YELLOW}', if(is_home, cards.home.yellow, cards.away.yellow)),
                struct('{labels.RED}', if(is_home, cards.home.red, cards.away.red))
            )) AS (colour, shown)""",
    )
    valid_cards = card_arrays.selectExpr("*", "inline(shown)").filter(
        is_not_blank("player")
    )
    return valid_cards.selectExpr(
        *_EVENT_COLUMNS,
        "colour",
        "position",
        "number AS shirt_number",
        "time AS minute_text",
    )


def fact_stat(bronze: DataFrame) -> DataFrame:
    """Return one row per named match statistic, leaving home and away values as strings."""
    valid_stats = (
        _with_match_id(bronze)
        .selectExpr(*_MATCH_COLUMNS, "inline(stats)")
        .filter(is_not_blank("stat"))
    )
    return valid_stats.selectExpr(
        *_MATCH_COLUMNS, "stat", "home AS home_value", "away AS away_value"
    )


def match_sides(matches: DataFrame) -> DataFrame:
    """Expand the match fact table to one row per side, with its result, coach and formation."""
    return club_results(matches).selectExpr(
        "*",
        "if(is_home, home_coach, away_coach) AS coach",
        "if(is_home, home_formation, away_formation) AS formation",
    )


def club_results(matches: DataFrame) -> DataFrame:
    """Derive each club's result from ``home``, ``away``, ``home_score`` and ``away_score``.

    A match with a missing score is not counted as a win, draw or loss, and earns no points.
    """
    sides = explode_sides(matches).selectExpr(
        "*",
        "if(is_home, home, away) AS club",
        "if(is_home, away, home) AS opponent",
        "if(is_home, home_score, away_score) AS goals_for",
        "if(is_home, away_score, home_score) AS goals_against",
    )
    results = sides.selectExpr(
        "*",
        "(goals_for > goals_against) IS TRUE AS won",
        "(goals_for = goals_against) IS TRUE AS drawn",
        "(goals_for < goals_against) IS TRUE AS lost",
    )
    points = expr(
        f"CASE WHEN won THEN {WIN_POINTS} WHEN drawn THEN {DRAW_POINTS} ELSE 0 END"
    )
    return results.withColumns({"side": side_label(), "points": points})


def player_events(goals: DataFrame, cards: DataFrame) -> DataFrame:
    """Union goals and cards. ``colour`` and the other card columns are null for goals."""
    return goals.unionByName(cards, allowMissingColumns=True)


def player_events_from_bronze(bronze: DataFrame) -> DataFrame:
    """Build the same rows as ``player_events`` in a single Bronze scan."""
    events = side_events(_sides_with_match_id(bronze)).filter(is_not_blank("player"))
    return events.select(
        *_EVENT_COLUMNS, "minute_text", "colour", "position", "shirt_number"
    )


def side_events(sides: DataFrame) -> DataFrame:
    """Expand ``explode_sides(bronze)`` to one row per goal or card.

    Each side also gets at least one row with a null ``player``. Chained generators support
    whole-stage codegen, unlike a single array built with higher-order functions.
    """
    event_arrays = sides.selectExpr(
        "*",
        f"""inline(array(
                struct(NULL, NULL, NULL),
                struct(if(is_home, goals_player.home, goals_player.away), NULL, NULL),
                struct(NULL, '{labels.YELLOW}', if(is_home, cards.home.yellow, cards.away.yellow)),
                struct(NULL, '{labels.RED}', if(is_home, cards.home.red, cards.away.red))
            )) AS (scorers, colour, shown)""",
    )
    events = (
        event_arrays.selectExpr(
            "*", "inline_outer(shown) AS (booked, position, shirt_number, booked_at)"
        )
        .selectExpr("*", "inline_outer(scorers) AS (scorer, minutes)")
        .selectExpr("*", "posexplode_outer(minutes) AS (goal_no, scored_at)")
    )
    return events.selectExpr(
        "*",
        "if(goal_no IS NULL, booked, scorer) AS player",
        "coalesce(scored_at, booked_at) AS minute_text",
    )


def filter_played_matches(matches: DataFrame) -> DataFrame:
    """Keep only played matches, as defined by ``is_played_match``."""
    return matches.filter(is_played_match())


def is_played_match() -> Column:
    """Return whether a match has both scores and two different, non-blank club names."""
    is_played = expr(
        "home_score IS NOT NULL AND away_score IS NOT NULL AND home != away"
    )
    return is_played & is_not_blank("home") & is_not_blank("away")


def with_date_and_scores(bronze: DataFrame) -> DataFrame:
    """Add ``match_date``, ``home_score`` and ``away_score``; unparseable values become null."""
    return bronze.withColumns(_typed_columns())


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each row into a home row and an away row, flagged by ``is_home``.

    Selecting columns by this flag, instead of exploding a pair of structs, lets Spark prune the
    columns that a report does not use.
    """
    return matches.selectExpr("*", "explode(array(true, false)) AS is_home")


def side_label() -> Column:
    """Map ``is_home`` to the home or away label."""
    return when(col("is_home"), labels.HOME).otherwise(labels.AWAY)


def _with_match_id(bronze: DataFrame) -> DataFrame:
    key = match_key("season", "round_no", "clubs.home", "clubs.away", "match_date")
    return with_date_and_scores(bronze).withColumn("match_id", key)


@cache
def _typed_columns() -> dict[str, Column]:
    """Return the date and score parsing expressions.

    Cached because nearly every job uses them and building them takes many JVM calls.
    """
    return {
        "match_date": day_first_date(col("date_text")),
        "home_score": score(col("goals.home")),
        "away_score": score(col("goals.away")),
    }


def _sides_with_match_id(bronze: DataFrame) -> DataFrame:
    return explode_sides(_with_match_id(bronze)).selectExpr(
        "*",
        "if(is_home, clubs.home, clubs.away) AS club",
        "if(is_home, clubs.away, clubs.home) AS opponent",
    )
