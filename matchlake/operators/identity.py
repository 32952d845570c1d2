"""Entity resolution: assign one ID per player across misspellings, transfers and shared nicknames.

A *spell* is a player name's consecutive seasons at one club. It is linked to that name's next spell
at the same club and to a plausible transfer destination. The transfer matching rules, from highest
to lowest confidence, are:

1. same league and shirt number, which also covers nicknames;
2. same league and full name;
3. same full name and shirt number in another league by the next season;
4. same full name in another league within the same season.

Spells are compared only within blocks keyed by rule, name and season pair, with both sides of each
block pre-aggregated. A block yields an edge only if it has exactly one candidate pair and neither
spell has a closer or higher-confidence edge. Players with the same name in other leagues therefore
never affect a transfer within a league.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    md5,
    struct,
    to_json,
)

from matchlake.functions.keys import key_to_binary, key_to_hex
from matchlake.functions.numbers import parse_integer
from matchlake.functions.text import fold_name
from matchlake.operators.spellings import standardize_spellings
from matchlake.scaling.components import with_connected_component
from matchlake.scaling.hot_groups import apply_within_groups
from matchlake.scaling.joins import latest_per_key, lookup_join
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import repartition_by_keys

_WRITTEN = ("player", "club")
_AT_CLUB = ("standard_name", "standard_club")
_TWO_WORDS = r"\P{Z}\p{Z}+\P{Z}"


def resolve_players(
    events: DataFrame, max_absence: int = 6, max_cross_league_gap: int = 1
) -> DataFrame:
    """Return one row per raw player name, club and season, with its resolved ``player_uid``.

    ``events`` is the output of ``facts.player_events``. A name is treated as a different player if
    it returns to a club or league more than ``max_absence`` seasons later, or appears in another
    league more than ``max_cross_league_gap`` seasons later. A mention without a club resolves to
    the player of that name in its competition at the time, if there is exactly one. Rows with a
    placeholder name such as '-' are kept with a null ID.
    """
    mention_counts = events.groupBy(
        *_WRITTEN, "season", "competition", "shirt_number"
    ).agg(count("*").alias("occurrences"), count("colour").alias("cards"))
    # Sorting by club improves compression, both here and in downstream shuffles.
    mentions = materialize(
        mention_counts.sortWithinPartitions("club", "player", "season")
    )
    clubs = materialize(_canonical_names(mentions, "club", "standard_club"))
    records = materialize(lookup_join(_aggregate_mentions(mentions), clubs, ["club"]))
    name_lookup = _canonical_names(records, "player", "standard_name", "standard_club")
    records = materialize(lookup_join(records, name_lookup, ["player"]))
    spells = materialize(_build_spells(records, _primary_leagues(mentions, clubs)))
    careers = materialize(_cluster_spells(spells, max_absence, max_cross_league_gap))
    return _with_player_uid(records, careers).select(
        "player_uid", *_WRITTEN, "season", *_AT_CLUB, "goals", "cards"
    )


def player_careers(resolved: DataFrame) -> DataFrame:
    """Aggregate the output of ``resolve_players`` into career totals per player."""
    season_club = expr("if(standard_club IS NULL, NULL, struct(season, standard_club))")
    by_player = resolved.filter("player_uid IS NOT NULL").groupBy(
        "player_uid", "standard_name"
    )
    return by_player.agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        expr("bigint(size(collect_set(standard_club))) AS clubs"),
        F.max(season_club)["standard_club"].alias("latest_club"),
        F.sum("goals").alias("goals"),
        F.sum("cards").alias("cards"),
    )


def _canonical_names(
    df: DataFrame, input_col: str, output_col: str, *scope: str
) -> DataFrame:
    grouped = df.groupBy(col(input_col).alias("raw_name"), *scope)
    name_lookup = standardize_spellings(
        grouped.agg(F.sum("occurrences").alias("occurrences")), scope
    )
    return name_lookup.selectExpr(
        f"raw_name AS {input_col}", f"standard_name AS {output_col}"
    )


def _aggregate_mentions(mentions: DataFrame) -> DataFrame:
    """Return one row per raw player and club, with arrays of season totals and shirt number counts."""
    mentions = repartition_by_keys(mentions, *_WRITTEN)
    season_totals = mentions.groupBy(*_WRITTEN, "season").agg(
        F.min("competition").alias("league"),
        expr("sum(occurrences - cards) AS goals"),
        F.sum("cards").alias("cards"),
    )
    seasons = season_totals.groupBy(*_WRITTEN).agg(
        expr("sum(goals + cards) AS occurrences"),
        expr("collect_list(struct(season, league, goals, cards)) AS totals"),
    )
    with_shirt = mentions.withColumn("shirt", parse_integer("shirt_number")).dropna(
        subset="shirt"
    )
    shirt_counts = with_shirt.groupBy(*_WRITTEN, "shirt").agg(
        F.sum("occurrences").alias("weight")
    )
    shirts = shirt_counts.groupBy(*_WRITTEN).agg(
        expr("collect_list(struct(shirt, weight)) AS shirts")
    )
    return seasons.join(shirts, list(_WRITTEN), "left")


def _primary_leagues(mentions: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return the competition with the most mentions of named players for each club."""
    valid_mentions = mentions.filter(fold_name(col("player")) != "").dropna(
        subset="competition"
    )
    total_occurrences = F.sum("occurrences").alias("occurrences")
    raw_club_counts = valid_mentions.groupBy(
        "club", col("competition").alias("league")
    ).agg(total_occurrences)
    league_counts = (
        raw_club_counts.join(clubs, "club")
        .groupBy("standard_club", "league")
        .agg(total_occurrences)
    )
    return latest_per_key(league_counts, ["standard_club"], ["occurrences"]).drop(
        "occurrences"
    )


def _build_spells(records: DataFrame, leagues: DataFrame) -> DataFrame:
    """Build spells with a season range, the name's most common shirt at the club and its primary league."""
    valid_records = records.dropna(subset=_AT_CLUB).select(
        *_AT_CLUB, "totals.season", "shirts"
    )
    grouped = repartition_by_keys(valid_records, *_AT_CLUB).groupBy(*_AT_CLUB)
    player_clubs = grouped.agg(
        expr(
            "sort_array(array_compact(array_distinct(flatten(collect_set(season))))) seasons"
        ),
        expr("flatten(collect_list(shirts)) AS shirts"),
    )
    spells = player_clubs.selectExpr(
        *_AT_CLUB,
        """array_max(transform(array_distinct(shirts.shirt), number -> struct(
               aggregate(shirts, 0L, (n, worn) -> n + if(worn.shirt = number, worn.weight, 0)),
               number AS shirt))).shirt AS shirt""",
        """inline(arrays_zip(filter(seasons, season -> NOT array_contains(seasons, season - 1)),
                             filter(seasons, season -> NOT array_contains(seasons, season + 1))))
           AS (since, until)""",
    )
    return lookup_join(spells, leagues, ["standard_club"])


def _cluster_spells(
    spells: DataFrame, max_absence: int, max_cross_league_gap: int
) -> DataFrame:
    """Assign each spell a ``uid``, the minimum spell key in its connected component."""
    spell_key = key_to_binary(md5(to_json(struct(*_AT_CLUB, "since"))))

    def build_edges(same_name_spells: DataFrame) -> DataFrame:
        keyed = same_name_spells.withColumn("spell", spell_key)
        return _return_edges(keyed, max_absence).union(
            _transfer_edges(keyed, max_absence, max_cross_league_gap)
        )

    edges = apply_within_groups(spells, ["standard_name"], build_edges).repartition(
        "standard_name"
    )
    clustered = with_connected_component(
        spells.withColumn("spell", spell_key), "spell", edges, "career"
    )
    # Each block yields at most one edge, so the number of seasons and shirts bounds this window.
    uid = F.min(spell_key).over(Window.partitionBy("career")).alias("uid")
    return repartition_by_keys(clustered, "career").select(
        *_AT_CLUB, "league", "since", "until", uid
    )


def _return_edges(spells: DataFrame, max_absence: int) -> DataFrame:
    # Spells per name and club are bounded by the number of seasons, so no skew handling is needed.
    spell_window = Window.partitionBy(*_AT_CLUB).orderBy("since")
    next_spell = lead(struct("spell", "since")).over(spell_window)
    pairs = spells.withColumn("next", next_spell).filter(
        f"next.since - until <= {max_absence}"
    )
    return pairs.selectExpr("standard_name", "spell AS a", "next.spell AS b")


def _transfer_edges(
    spells: DataFrame, max_absence: int, max_cross_league_gap: int
) -> DataFrame:
    spell_rules = spells.withColumn(
        "is_full", col("standard_name").rlike(_TWO_WORDS)
    ).selectExpr(
        "standard_name",
        "struct(since, until, spell) AS own",
        f"""inline(array(
                (1, league, shirt, {max_absence}, shirt IS NOT NULL),
                (2, league, NULL AS shirt, {max_absence}, is_full IS TRUE),
                (3, NULL AS league, shirt, {max_cross_league_gap}, is_full AND shirt IS NOT NULL),
                (4, NULL AS league, NULL AS shirt, 0, is_full IS TRUE)
            )) AS (kind, league, shirt, max_gap, applies)""",
    )
    endpoints = spell_rules.filter("applies").selectExpr(
        "*", "stack(2, own.until, own, NULL, own.since, NULL, own) AS (season, a, b)"
    )
    # A single-season spell is on both sides, so a block with one pair has up to two spells per side.
    endpoint_aggs = (
        f"if(count({endpoint}) IN (1, 2), array_distinct(array(min({endpoint}), max({endpoint}))), NULL) AS {endpoint}"
        for endpoint in "ab"
    )
    blocking_keys = ("standard_name", "kind", "league", "shirt", "max_gap")
    season_endpoints = endpoints.groupBy(*blocking_keys, "season").agg(
        *map(expr, endpoint_aggs)
    )
    endpoint_lists = season_endpoints.groupBy(*blocking_keys).agg(
        collect_list("a").alias("leavers"), collect_list("b").alias("joiners")
    )
    blocks = endpoint_lists.selectExpr("*", "explode(leavers) AS a").selectExpr(
        "*",
        "explode(filter(joiners, new -> new[0].since - a[0].until BETWEEN 0 AND max_gap)) AS b",
    )
    candidate_pairs = blocks.withColumn(
        "gap", expr("b[0].since - a[0].until")
    ).selectExpr(
        "standard_name",
        "struct(kind > 2, gap, kind) AS doubt",
        """flatten(transform(a, old -> transform(
               filter(b, new -> old < new), new -> (old.spell AS a, new.spell AS b)))) AS pairs""",
    )
    edges = candidate_pairs.filter("size(pairs) = 1").selectExpr(
        "standard_name", "doubt", "inline(pairs)"
    )
    # A spell appears in one block per rule and gap, which bounds these window partitions.
    best_ranks = {
        f"best_{endpoint}": F.min("doubt").over(
            Window.partitionBy("standard_name", endpoint)
        )
        for endpoint in "ab"
    }
    return (
        edges.withColumns(best_ranks)
        .filter("doubt = best_a AND doubt = best_b")
        .drop("doubt", *best_ranks)
    )


def _with_player_uid(records: DataFrame, careers: DataFrame) -> DataFrame:
    """Explode records by season and add the spell's ID, or else one from ``_with_fallback_uid``."""
    grouped = repartition_by_keys(careers, *_AT_CLUB).groupBy(*_AT_CLUB)
    spell_lookup = grouped.agg(
        expr("collect_list(struct(since, until, uid)) AS spells")
    )
    columns = (*_WRITTEN, *_AT_CLUB, inline("totals"))
    seasons = records.join(spell_lookup, list(_AT_CLUB), "left").select(
        *columns, "spells"
    )
    uid = expr(
        "get(filter(spells, spell -> season BETWEEN spell.since AND spell.until), 0).uid"
    )
    needs_fallback = expr(
        "standard_name IS NOT NULL AND (standard_club IS NULL OR season IS NULL)"
    )
    resolved = (
        seasons.filter(~needs_fallback)
        .withColumn("player_uid", key_to_hex(uid))
        .drop("spells")
    )
    return resolved.unionByName(
        _with_fallback_uid(records.select(*columns).filter(needs_fallback), careers)
    )


def _with_fallback_uid(unmatched: DataFrame, careers: DataFrame) -> DataFrame:
    """Resolve mentions without a spell by a unique name, league and season match, or generate an ID."""
    join_keys = ("standard_name", "league", "season")
    name_league_keys = join_keys[:2]
    candidates = lookup_join(
        careers,
        unmatched.select(*name_league_keys).distinct(),
        name_league_keys,
        "left_semi",
    )
    candidate_seasons = candidates.selectExpr(
        "*", "explode(sequence(since - 1, until + 1)) AS season"
    )
    unambiguous_uid = expr("if(min(uid) = max(uid), min(uid), NULL) AS uid")
    joined = lookup_join(
        unmatched, candidate_seasons.groupBy(*join_keys).agg(unambiguous_uid), join_keys
    )
    generated_uid = md5(to_json(struct(*join_keys)))
    return joined.withColumn(
        "player_uid", coalesce(key_to_hex("uid"), generated_uid)
    ).drop("uid")
