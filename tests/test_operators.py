"""Edge-case tests for operators, using synthetic matches and hand-computed expected results."""

from datetime import date, datetime, timezone

import pytest

from matchlake.frames import create_small_df
from matchlake.models.expected_goals import side_statistics
from matchlake.operators import (
    cleansing,
    facts,
    history,
    match_flow,
    results,
    scoring,
    statistics,
)
from matchlake.queries import silver
from tests.hostile import write_tables
from tests.small_season import card, pair, scorer, stat
from tests.support import build_match_fact, to_sorted_tuples


@pytest.fixture
def bronze(spark, tmp_path):
    """Return a factory for Bronze Alfa vs Beta matches on consecutive days, with field overrides."""

    def make_bronze(*matches):
        defaults = {
            "competition": "liga",
            "season": 2024,
            "clubs": pair("Alfa", "Beta"),
        }
        rows = [
            defaults
            | {"record_id": n, "round_no": n, "date_text": f"{n}/5/24"}
            | overrides
            for n, overrides in enumerate(matches, 1)
        ]
        return silver.bronze(spark, write_tables(tmp_path, {"raw_matches": rows}))

    return make_bronze


def make_goal_timeline(home, away):
    return {
        "goals": pair(str(len(home)), str(len(away))),
        "goals_player": pair([scorer("Ana", *home)], [scorer("Bia", *away)]),
    }


def test_custom_standings_rules_change_ranking(spark):
    scores = [("A", "C", 5, 0), ("A", "D", 0, 1), ("B", "C", 0, 0), ("B", "D", 0, 0)]
    scores += [("B", "C", 0, 0), ("C", "D", 0, 0)]
    matches = build_match_fact(spark, [("liga", 1990, 1, *score) for score in scores])

    def get_standings(rules):
        return to_sorted_tuples(
            results.standings(matches, rules).select("rank", "club", "points")
        )

    assert get_standings(results.StandingsRules()) == [
        (1, "D", 5),
        (2, "A", 3),
        (3, "B", 3),
        (4, "C", 3),
    ]
    old_rules = results.StandingsRules(win_points=2, tie_breaks=("points",))
    assert get_standings(old_rules) == [
        (1, "D", 4),
        (2, "B", 3),
        (2, "C", 3),
        (3, "A", 2),
    ]


def test_streaks_skip_unplayed_matches_and_prefer_the_earlier_run(bronze):
    scores = ["10", "?0", "11", "01", "20", "30", "01", "00"]
    matches = facts.fact_match(bronze(*({"goals": pair(*score)} for score in scores)))
    assert to_sorted_tuples(history.club_streaks(matches))[0] == (
        "Alfa",
        7,
        2,
        2,
        2,
        1,
        date(2024, 5, 1),
    )


def test_returning_coach_starts_new_spell(bronze):
    coaches = ["Um", " ", "Um", "Dois", "Um"]
    matches = facts.fact_match(
        bronze(*({"coach": pair(coach, None)} for coach in coaches))
    )
    spells = history.coach_spells(matches).select("spell_no", "coach", "played")
    assert to_sorted_tuples(spells) == [(1, "Um", 2), (2, "Dois", 1), (3, "Um", 1)]


def test_comebacks_order_added_time_and_apply_simultaneous_goals_together(bronze):
    comeback = make_goal_timeline(["46'", "50'", "90+10'"], ["10'", "45+9'"])
    simultaneous_goals = make_goal_timeline(["30'"], ["30'"])
    incomplete = make_goal_timeline(["80'"], ["?"])
    report = match_flow.comebacks(bronze(comeback, simultaneous_goals, incomplete))
    assert to_sorted_tuples(report) == [
        (2024, "Alfa", 1, 1, 0, 3, 2),
        (2024, "Beta", 1, 0, 0, 0, 0),
    ]


def test_goal_is_ordered_before_red_card_in_same_minute(bronze):
    def make_red_cards(home, away):
        return {
            "cards": pair(
                *(
                    {"red": [card("X", time) for time in times]}
                    for times in (home, away)
                )
            )
        }

    one_side = make_goal_timeline(["45+1'"], ["45+2'", "70'"]) | make_red_cards(
        ["80'", "45+1'"], ["?"]
    )
    both_sides = make_goal_timeline([], ["70'"]) | make_red_cards(["10'"], ["20'"])
    report = match_flow.red_card_impact(bronze(one_side, both_sides))
    assert to_sorted_tuples(report) == [(2024, "MANDANTE", 1, 45.0, 1, 0, 0, 2)]


def test_only_stoppage_histogram_includes_added_time(bronze):
    goals = facts.fact_goal(
        bronze(make_goal_timeline(["45+2'", "90'", "90+3'", "121'"], []))
    )
    assert to_sorted_tuples(scoring.goal_minute_histogram(goals)) == [("76-90", 1)]
    overall = scoring.stoppage_goal_histogram(goals).filter("season IS NULL")
    expected = [("31-45", 1), ("76-90", 0), ("90+", 1)]
    assert to_sorted_tuples(overall.select("bucket", "added_time_goals")) == expected


def test_stat_averages_round_exactly_and_handle_large_values(bronze):
    stats = [
        stat("Tie", "1.005", "-1.005"),
        stat("Big", "4" + "0" * 40, "?"),
        stat("Big", "0", ""),
    ]
    means = statistics.stat_averages(facts.fact_stat(bronze({"stats": stats})))
    assert to_sorted_tuples(means.select("mean_value")) == [(-1.01,), (1.01,), (2e40,)]


def test_model_features_use_first_valid_value_per_side(bronze):
    stats = [
        None,
        stat("Shots", "n/a", "3"),
        stat("Shots", " 7", "4"),
        stat("Shots", "8", "5"),
    ]
    features = side_statistics(bronze({"stats": stats})).select(
        "is_home", "shots", "corners"
    )
    assert to_sorted_tuples(features) == [(False, 3.0, None), (True, 7.0, None)]


def test_drop_blank_keeps_tabs_and_stage_metadata_uses_given_timestamp(spark):
    names = create_small_df(spark, [(None,), ("",), ("  ",), ("\t",)], "name STRING")
    timestamp = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    actual = cleansing.add_stage_metadata(
        cleansing.drop_blank(names, "name"), "silver_x", timestamp
    )
    assert to_sorted_tuples(actual) == [("\t", "silver_x", timestamp)]
