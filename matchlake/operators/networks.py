"""Graph analytics with clubs as vertices and matches as edges."""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit

from matchlake.frames import union_all
from matchlake.operators.cleansing import normalize_names
from matchlake.operators.facts import club_results, filter_played_matches
from matchlake.scaling import windows
from matchlake.scaling.components import with_connected_component
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize, create_scratch_folder


def club_networks(matches: DataFrame) -> DataFrame:
    """Assign each club to a network, its connected component in the match graph.

    Results are only comparable within a network. Each is named after the club that sorts first.
    """
    pairs = matches.selectExpr("home AS a", "away AS b").distinct()
    edges = materialize(normalize_names(pairs, "a", "b")).filter("a != '' AND b != ''")
    clubs = edges.selectExpr("explode(array(a, b)) AS club").distinct()
    components = with_connected_component(clubs, "club", edges, "component")
    aggregates = {"network": F.min("club"), "network_size": count("*")}
    return windows.with_group_aggregates(components, ["component"], aggregates).drop(
        "component"
    )


def club_strength(
    matches: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_links_per_task: int = 2_000_000,
) -> DataFrame:
    """Compute club strength as PageRank over played matches, with edges from loser to winner.

    Unbeaten clubs are dangling nodes, whose strength is redistributed uniformly. Strengths sum to 1.

    Edges are partitioned once, so each iteration shuffles only strengths. A club with more than
    ``max_links_per_task`` outgoing edges is salted across several buckets (``lanes``). The dangling
    mass is a single scalar, observed while the previous iteration is materialized.
    """
    by_pair = club_results(filter_played_matches(matches)).groupBy("club", "opponent")
    head_to_head = materialize(
        by_pair.agg(
            count_if("won").alias("victories"), count_if("lost").alias("defeats")
        )
    )
    num_salt_buckets = count_if(col("defeats") > 0) / max(max_links_per_task, 1)
    club_totals = head_to_head.groupBy("club").agg(
        F.sum("victories").alias("wins"),
        F.sum("defeats").alias("losses"),
        ceil(num_salt_buckets).alias("lanes"),
    )
    count_observation = Observation()
    count_metrics = count("*").alias("clubs"), expr("count_if(losses = 0) AS unbeaten")
    clubs = materialize(club_totals.observe(count_observation, *count_metrics))
    num_clubs = max(count_observation.get["clubs"], 1)
    strengths = clubs.withColumn("strength", lit(1 / num_clubs))
    dangling_mass = count_observation.get["unbeaten"] / num_clubs

    scratch_folders = cycle(
        [create_scratch_folder(matches.sparkSession, "strengths") for _ in range(2)]
    )
    edges = _transition_edges(head_to_head, clubs, damping).persist()
    try:
        for _ in range(iterations):
            base_strengths = clubs.withColumn(
                "strength", lit((1 - damping + damping * dangling_mass) / num_clubs)
            )
            dangling_observation, dangling_metric = Observation(), expr(
                "sum(if(losses = 0, strength, 0)) AS total"
            )
            next_strengths = _propagate_strength(strengths, edges, base_strengths)
            strengths = materialize(
                next_strengths.observe(dangling_observation, dangling_metric),
                next(scratch_folders),
            )
            dangling_mass = dangling_observation.get["total"] or 0.0
    finally:
        edges.unpersist()
    return strengths.select("club", "strength", "wins", "losses")


def _transition_edges(
    head_to_head: DataFrame, clubs: DataFrame, damping: float
) -> DataFrame:
    """Build edges weighted by the ``share`` of strength a ``club`` sends a ``target`` per iteration."""
    edges = lookup_join(head_to_head.filter("defeats > 0"), clubs, ["club"]).selectExpr(
        "club",
        "pmod(xxhash64(opponent), lanes) AS lane",
        "opponent AS target",
        f"{damping}D * defeats / losses AS share",
    )
    return edges.repartition("club", "lane")


def _propagate_strength(
    strengths: DataFrame, edges: DataFrame, base_strengths: DataFrame
) -> DataFrame:
    """Run one PageRank iteration, adding each club's incoming contributions to its base strength."""
    salted_strengths = strengths.filter("lanes > 0").selectExpr(
        "club", "explode(sequence(0, lanes - 1)) AS lane", "strength"
    )
    contributions = edges.join(
        salted_strengths.hint("shuffle_hash"), ["club", "lane"]
    ).selectExpr("target AS club", "strength * share AS strength")
    passthrough_aggs = (F.max(name).alias(name) for name in ("wins", "losses", "lanes"))
    by_club = union_all([base_strengths, contributions]).groupBy("club")
    return by_club.agg(F.sum("strength").alias("strength"), *passthrough_aggs)
