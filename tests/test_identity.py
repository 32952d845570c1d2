"""Player identity resolution tests on synthetic careers with known ground truth."""

from collections import defaultdict

import pytest

from matchlake.frames import create_small_df
from matchlake.operators import identity
from matchlake.queries import players
from matchlake.scaling.scratch import materialize
from tests.support import get_shuffle_metrics, run_sql_file

# Each person's mentions as (name, club, season, competition, shirt). A null shirt marks a goal.
PEOPLE = {
    "moves abroad and is misspelled": [
        ("João Carvalho", "Atlético Norte", 2010, "north", "9"),
        ("João Carvalho", "Atlético Norte", 2011, "north", None),
        ("JOAO  CARVALHO", "Atletico Nrte", 2011, "north", None),
        ("João Carvlho", "Atlético Norte", 2012, "north", "9"),
        ("João Carvalho", "Real Sul", 2012, "south", "10"),
        ("João Carvalho", "-", 2013, "south", None),
    ],
    "namesake a generation later": [("João Carvalho", "Real Sul", 2024, "south", "10")],
    "one letter off, but never a team-mate": [
        ("João Carvalha", "Leste", 2011, "north", "9")
    ],
    "nickname that transfers": [
        ("Zezinho", "Atlético Norte", 2010, "north", "7"),
        ("Zezinho", "Leste", 2011, "north", "7"),
        ("zezinho", "Leste", 2012, "cup", None),
    ],
    "same nickname, other shirt": [("Zezinho", "Oeste", 2013, "north", "4")],
    "same nickname and shirt, other league": [
        ("Zezinho", "Real Sul", 2014, "south", "7")
    ],
    "first of two full namesakes": [
        ("José Silva", "Leste", s, "north", "5") for s in (2015, 2016)
    ],
    "second of them": [("José Silva", "Oeste", s, "north", "5") for s in (2015, 2016)],
    "changes club and shirt": [
        *(("Rui Moreira", "Leste", season, "north", "2") for season in (2010, 2011)),
        *(("Rui Moreira", "Oeste", season, "north", "6") for season in (2012, 2013)),
    ],
    "namesake at that time in an unrelated league": [
        ("Rui Moreira", "Distante", season, "far", "2") for season in range(2009, 2015)
    ],
    **{
        f"one of five namesakes, from {first_season}": [
            (
                "Luís Pereira",
                f"C{first_season}",
                season,
                f"league {first_season}",
                str(first_season % 100),
            )
            for season in range(first_season, first_season + 5)
        ]
        for first_season in range(2003, 2025, 5)
    },
    None: [("nan", "Leste", 2011, "north", "3"), ("-", None, 2011, "north", None)],
}


@pytest.fixture(scope="module")
def resolved(spark):
    rows = [
        (*mention, mention[-1] and "AMARELO")
        for mentions in PEOPLE.values()
        for mention in mentions
    ]
    ddl = """player STRING, club STRING, season BIGINT, competition STRING,
             shirt_number STRING, colour STRING"""
    return materialize(identity.resolve_players(create_small_df(spark, rows, ddl)))


def test_assigns_one_unique_id_per_person(resolved):
    actual = defaultdict(set)
    for row in resolved.collect():
        actual[row.player_uid].add((row.player, row.club, row.season))
    expected = {
        person: {mention[:3] for mention in mentions}
        for person, mentions in PEOPLE.items()
    }
    assert actual.pop(None) == expected.pop(None)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_careers_aggregate_across_spellings_and_clubs(resolved):
    careers = {
        tuple(row)
        for row in identity.player_careers(resolved).drop("player_uid").collect()
    }
    assert ("João Carvalho", 2010, 2013, 2, "Real Sul", 3, 3) in careers
    assert ("Zezinho", 2010, 2012, 2, "Leste", 1, 2) in careers


def test_sample_resolution_preserves_events_and_keeps_positions_consistent(
    spark, data_root
):
    """Positions are not used for matching, so they serve as held-out validation."""
    data_dir = data_root / "sf0.01"
    rows = players.player_identity_resolution(spark, str(data_dir)).collect()
    events = run_sql_file(data_dir, "player_events").to_pylist()
    assert sum(row.goals + row.cards for row in rows) == len(events)

    uid_by_mention = {
        (row.player, row.club, row.season): row.player_uid for row in rows
    }
    positions_by_uid = defaultdict(set)
    for event in events:
        if event["position"]:
            uid = uid_by_mention[event["player"], event["club"], event["season"]]
            positions_by_uid[uid].add(event["position"])
    assert sum(
        len(positions) > 1 for positions in positions_by_uid.values()
    ) < 0.005 * len(positions_by_uid)
    assert len(set(uid_by_mention.values())) < 0.7 * len(
        {key[:2] for key in uid_by_mention}
    )


def test_shuffle_size_does_not_grow_with_seasons_of_absence(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.extend(get_shuffle_metrics(df))
        return materialize(df)

    monkeypatch.setattr(identity, "materialize", materialize_spy)
    events = spark.range(200).selectExpr(
        "concat('Rui ', md5(string(id div 2))) AS player",
        "concat('C', id % 2) AS club",
        "2000 + 20 * (id % 2) AS season",
        "'north' AS competition",
        "'9' AS shirt_number",
        "'AMARELO' AS colour",
    )
    resolved_df = materialize_spy(identity.resolve_players(events, max_absence=20))
    assert resolved_df.select("player_uid").distinct().count() == 100
    assert max(shuffle_counts) == 200


def test_careers_use_single_shuffle(resolved):
    assert len(get_shuffle_metrics(identity.player_careers(resolved))) == 1
