"""Compare Elo, PageRank, networks and spelling groups with brute force on synthetic matches."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from matchlake.operators import networks, ratings, spellings
from matchlake.scaling.hot_groups import GROUP_ROWS_SETTING
from matchlake.session import session_settings
from tests.support import assert_same_rows, build_match_fact, to_sorted_tuples

EDGE_CASE_MATCHES = [
    ("cup", 2020, 1, "Hub", "Hub", 1, 0),
    ("cup", 2020, 1, " ", "C1", 1, 0),
    ("cup", 2020, 1, None, "C1", 1, 0),
    ("cup", 2020, 1, "C1", "C2", None, 0),
]


@pytest.fixture(scope="module")
def played():
    """Generate matches skewed to one competition and club. 'Ace' never loses; 'Dud' never wins."""
    rng = random.Random(3)
    matches = [
        ("cup", 2020, 1, "Ace", "Dud", 2**31 - 1, -1),
        ("far", 2021, 1, "P", "Q", 0, 0),
    ]
    for _ in range(150):
        clubs = rng.sample([f"C{n}" for n in range(12)], 2)
        if rng.random() < 0.4:
            clubs[rng.randrange(2)] = "Hub"
        matchday = (
            rng.choice(["cup", "cup", "liga"]),
            rng.choice([2020, 2022]),
            rng.choice([2, 10]),
        )
        matches.append((*matchday, *clubs, rng.randrange(3), rng.randrange(3)))
    return matches + matches[:9]


def compute_reference_elo(matches):
    rating = defaultdict(lambda: 1500.0)
    season_end_ratings = {}
    appearances = Counter(
        (*match[:2], club) for match in matches for club in match[3:5]
    )
    for matchday in sorted({match[:3] for match in matches}):
        competition = matchday[0]
        residuals = defaultdict(list)
        for *_, home, away, home_score, away_score in (
            m for m in matches if m[:3] == matchday
        ):
            expected = 1 / (
                1
                + 10
                ** ((rating[competition, away] - rating[competition, home] - 60) / 400)
            )
            result = (
                1 if home_score > away_score else 0.5 if home_score == away_score else 0
            )
            residuals[home].append(result - expected)
            residuals[away].append(expected - result)
        for club, values in residuals.items():
            rating[competition, club] += 20 * mean(values)
            season_end_ratings[(*matchday[:2], club)] = rating[competition, club]
    return [
        (*key, value, appearances[key]) for key, value in season_end_ratings.items()
    ]


def test_elo_matches_reference(spark, played):
    actual = ratings.elo_ratings(build_match_fact(spark, played + EDGE_CASE_MATCHES))
    assert_same_rows(actual, compute_reference_elo(played))


def test_elo_matches_reference_with_skewed_competition(spark, played, at_scale):
    with session_settings(spark, {GROUP_ROWS_SETTING: "15"}):
        actual = ratings.elo_ratings(
            build_match_fact(spark, played + EDGE_CASE_MATCHES)
        )
    assert_same_rows(actual, compute_reference_elo(played))


@pytest.mark.parametrize("max_links_per_task", [0, 1000])
def test_club_strength_matches_reference_pagerank(spark, played, max_links_per_task):
    clubs = {club for match in played for club in match[3:5]}
    edges = [(a, b) if x < y else (b, a) for *_, a, b, x, y in played if x != y]
    losses, wins = (Counter(side) for side in zip(*edges))
    strength = dict.fromkeys(clubs, 1 / len(clubs))
    for _ in range(20):
        contributions = dict.fromkeys(
            clubs, sum(strength[c] for c in clubs - set(losses)) / len(clubs)
        )
        for loser, winner in edges:
            contributions[winner] += strength[loser] / losses[loser]
        strength = {
            club: 0.15 / len(clubs) + 0.85 * contributions[club] for club in clubs
        }
    matches_df = build_match_fact(spark, played + EDGE_CASE_MATCHES)
    actual = networks.club_strength(matches_df, max_links_per_task=max_links_per_task)
    assert_same_rows(
        actual, [(club, strength[club], wins[club], losses[club]) for club in clubs]
    )


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def test_club_networks_match_connected_components(spark, at_scale):
    rng = random.Random(5)
    edges = [(f"C{rng.randrange(200)}", f"C{rng.randrange(200)}") for _ in range(140)]
    raw_club_pairs = [(home.lower(), f" Ç{away[1:]}") for home, away in edges]
    raw_club_pairs += [("Solo", "SOLO"), ("C1", "-"), ("C2", None), ("教", "Lost")]
    matches_df = build_match_fact(
        spark, [("cup", 2020, 1, *clubs, None, None) for clubs in raw_club_pairs]
    )
    components = compute_reference_components(
        {"SOLO", *(club for edge in edges for club in edge)}, edges
    )
    expected = [
        (club, min(component), len(component)) for club, component in components.items()
    ]
    assert_same_rows(networks.club_networks(matches_df), expected)


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 8:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_spelling_groups_match_brute_force(spark, at_scale):
    rng = random.Random(7)
    names = ["".join(rng.choices("ABCD", k=rng.randint(7, 12))) for _ in range(40)]
    for _ in range(300):
        name = rng.choice(names)
        position = rng.randint(0, len(name))
        replacement = rng.choice(["", "A", "b", "AB"])
        names.append(
            name[:position] + replacement + name[position + rng.randint(0, 1) :]
        )
    names += ["L" * 1500 + "X", "L" * 1500 + "Y", "ABCDEFGH", "ABCDEFHG", "ABCDEFG"]
    counts = Counter(names)
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if is_within_one_edit(a.upper(), b.upper())
    ]
    expected = [
        (
            name,
            name.upper(),
            min(group, key=lambda n: (-counts[n], n)),
            counts[name],
            len(group),
        )
        for name, group in compute_reference_components(counts, edges).items()
    ]
    matches_df = build_match_fact(
        spark, [("cup", 2020, 1, name, "-", 0, 0) for name in [*names, None]]
    )
    assert_same_rows(spellings.club_spelling_groups(matches_df), expected)


@pytest.mark.parametrize(
    "operator",
    [
        ratings.elo_ratings,
        networks.club_strength,
        networks.club_networks,
        spellings.club_spelling_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert to_sorted_tuples(operator(build_match_fact(spark, []))) == []
