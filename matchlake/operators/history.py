"""Club, coach and player history.

These operators partition by name across all competitions and seasons. A placeholder club or a common
nickname causes heavy partition skew, so all ordering goes through ``scaling.windows``.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    zeroifnull,
)

from matchlake.operators.cleansing import drop_blank
from matchlake.operators.facts import club_results, match_sides, filter_played_matches
from matchlake.scaling import windows

_PLAYING_ORDER = ("match_date", "record_id")

# Maps each streak type to the SQL condition that ends it.
_STREAK_END_CONDITIONS = {"wins": "NOT won", "unbeaten": "lost", "winless": "won"}


def club_form(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each club's rolling totals and rest days before each played match."""
    metrics = ("points", "goals_for", "goals_against")

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-window_size, -1)
        return {
            "form_matches": count("*").over(trailing_window),
            **{
                f"form_{name}": zeroifnull(F.sum(name).over(trailing_window))
                for name in metrics
            },
            "rest_days": datediff("match_date", lag("match_date").over(window)),
        }

    results = _dated_results(matches, *metrics)
    return windows.with_lookback_columns(
        results, ["club"], _PLAYING_ORDER, window_size, build_form_columns
    ).drop(*metrics)


def club_streaks(matches: DataFrame) -> DataFrame:
    """Compute each club's longest winning, unbeaten and winless streaks and current unbeaten streak."""
    results = _dated_results(matches, "won", "lost")
    # Gaps and islands: matches in a streak share the same running count of streak-ending results.
    end_flags = {
        streak_type: expr(f"int({end_condition})")
        for streak_type, end_condition in _STREAK_END_CONDITIONS.items()
    }
    with_streak_ids = windows.running_totals(
        results, ["club"], _PLAYING_ORDER, end_flags
    )
    streak_structs = ", ".join(
        f"struct('{streak_type}' AS kind, {streak_type} AS run_no, NOT ({end_condition}) AS inside)"
        for streak_type, end_condition in _STREAK_END_CONDITIONS.items()
    )
    unpivoted = with_streak_ids.selectExpr(
        "club", "match_date", f"inline(array({streak_structs}))"
    )
    streaks = unpivoted.groupBy("club", "kind", "run_no").agg(
        count("*").alias("matches"),
        count_if("inside").alias("length"),
        expr("min(match_date) FILTER (WHERE inside) AS first_date"),
    )
    unbeaten_filter = "FILTER (WHERE kind = 'unbeaten')"
    return streaks.groupBy("club").agg(
        expr(f"sum(matches) {unbeaten_filter} AS played"),
        *(
            expr(f"max(if(kind = '{streak_type}', length, 0)) AS longest_{streak_type}")
            for streak_type in _STREAK_END_CONDITIONS
        ),
        expr(f"max_by(length, run_no) {unbeaten_filter} AS current_unbeaten"),
        expr(
            f"max_by(first_date, struct(length, -run_no)) {unbeaten_filter} AS unbeaten_from"
        ),
    )


def coach_spells(matches: DataFrame) -> DataFrame:
    """Summarize each club's continuous coaching spells, with the previous spell's points per match."""
    sides = drop_blank(
        match_sides(matches.filter("match_date IS NOT NULL")), "club", "coach"
    )
    coach_results = sides.select("club", "coach", *_PLAYING_ORDER, "is_home", "points")
    order_by = [*_PLAYING_ORDER, desc("is_home")]
    numbered = windows.run_number(
        coach_results, ["club"], order_by, ["coach"], "spell_no"
    )
    spells = numbered.groupBy(
        "club", col("spell_no").cast("int").alias("spell_no"), "coach"
    ).agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        count("*").alias("played"),
        F.sum("points").alias("points"),
        avg("points").alias("points_per_match"),
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_points_per_match": lag("points_per_match").over(window)}

    return windows.with_lookback_columns(
        spells, ["club"], ["spell_no"], 1, build_lag_columns
    )


def player_club_history(events: DataFrame) -> DataFrame:
    """Number each player name's clubs by first appearance and flag the latest club.

    ``events`` is the output of ``facts.player_events``. Players who share a name are treated as one
    player here; ``identity`` disambiguates them.
    """
    sort_key = expr("struct(season, round_no, record_id, NOT is_home AS is_away)")
    events_with_club = drop_blank(events, "club")
    player_clubs = events_with_club.groupBy("player", "club").agg(
        F.min(sort_key).alias("first_seen"),
        F.max(sort_key).alias("last_seen"),
        expr("count_if(colour IS NULL) AS goals"),
        count("colour").alias("cards"),
    )
    numbered = windows.row_number(player_clubs, ["player"], ["first_seen"], "club_no")
    careers = windows.with_group_aggregates(
        numbered, ["player"], {"career_end": F.max("last_seen")}
    )
    return careers.selectExpr(
        "player",
        "club",
        "int(club_no) AS club_no",
        "first_seen.season AS first_season",
        "last_seen.season AS last_season",
        "goals",
        "cards",
        "last_seen = career_end AS is_latest",
    )


def _dated_results(matches: DataFrame, *columns: str) -> DataFrame:
    dated_matches = filter_played_matches(matches).filter("match_date IS NOT NULL")
    return club_results(dated_matches).select(
        "record_id", "club", "match_date", *columns
    )
