"""Elo ratings.

Rounds must be processed in order, but competitions are independent, as are the matches of a round.
Normal-sized competitions are therefore hash-partitioned across tasks, and each task processes one
round of all its competitions in a single vectorized step. Competitions too large for one task are
processed with distributed joins.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, nvl, pmod, zeroifnull

from matchlake.frames import create_small_df, union_all
from matchlake.operators.facts import explode_sides, filter_played_matches
from matchlake.scaling.hot_groups import apply_by_group_size
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize, create_scratch_folder, scratch_scope
from matchlake.scaling.sizes import shuffle_partitions

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATINGS_SCHEMA = (
    "competition STRING, season BIGINT, club STRING, rating DOUBLE, played BIGINT"
)
_ROUND_KEYS = ("competition", "season", "round_no")
_CLUB_KEYS = ("competition", "club")
_ROUNDS_PER_WRITE = 4


@dataclass(frozen=True)
class EloRules:
    """Parameters of the Elo rating system, in rating points."""

    start: float = 1500.0
    home_bonus: float = 60.0
    spread: float = 400.0
    k_factor: float = 20.0

    def expectation(self, home_rating, away_rating):
        """Return the home side's expected score, from 0 to 1. Accepts arrays or columns."""
        return 1 / (
            1 + 10 ** ((away_rating - home_rating - self.home_bonus) / self.spread)
        )


def elo_ratings(matches: DataFrame, rules: EloRules = EloRules()) -> DataFrame:
    """Compute each club's end-of-season rating for every competition and season it played in.

    All matches in a round use the pre-round ratings. A club with several matches in a round is
    updated by their mean residual (actual minus expected score), so duplicate records do not
    inflate the change.
    """
    grouped_matches = filter_played_matches(matches).groupBy(
        *_ROUND_KEYS, "home", "away"
    )
    pairings = grouped_matches.agg(
        count("*").alias("matches"),
        expr("sum(sign(bigint(home_score) - away_score) + 1) / 2 AS home_result"),
    )
    rate_small, rate_large = (
        partial(fn, rules=rules) for fn in (_rate_in_tasks, _rate_by_joins)
    )
    return apply_by_group_size(pairings, ["competition"], rate_small, rate_large)


def _rate_in_tasks(pairings: DataFrame, rules: EloRules) -> DataFrame:
    def rate_bucket(table: pa.Table) -> pa.Table:
        return _rate_table(
            table.sort_by([(name, "ascending") for name in sort_keys]), rules
        )

    sort_keys = ("season", "round_no", "home", "away")
    num_tasks = shuffle_partitions(pairings)
    bucketed = pairings.withColumn("task", pmod(F.hash("competition"), num_tasks))
    return bucketed.groupBy("task").applyInArrow(rate_bucket, _RATINGS_SCHEMA)


def _rate_table(pairings: pa.Table, rules: EloRules) -> pa.Table:
    """Compute ratings for whole competitions from their chronologically sorted pairings."""
    clubs, club_ids = _index_clubs(pairings)
    seasons, rounds, counts, results = (
        pairings[name].to_numpy()
        for name in ("season", "round_no", "matches", "home_result")
    )
    ratings = np.full(len(clubs), float(rules.start))
    snapshots = []
    for season_rows in _split_on_change(np.arange(len(pairings)), seasons):
        played = np.zeros(len(clubs), np.int64)
        for rows in _split_on_change(season_rows, rounds):
            residual = results[rows] - counts[rows] * rules.expectation(
                *ratings[club_ids[:, rows]]
            )
            round_clubs, inverse = np.unique(
                club_ids[:, rows].ravel(), return_inverse=True
            )
            appearances = np.bincount(inverse, np.tile(counts[rows], 2)).astype(
                np.int64
            )
            residual_sums = np.bincount(inverse, np.concatenate([residual, -residual]))
            ratings[round_clubs] += rules.k_factor * residual_sums / appearances
            played[round_clubs] += appearances
        active = np.flatnonzero(played)
        competition, club = clubs.take(active).columns
        season = np.full(len(active), seasons[season_rows[0]])
        columns = [competition, season, club, ratings[active], played[active]]
        snapshots.append(
            pa.table(columns, ["competition", "season", "club", "rating", "played"])
        )
    return pa.concat_tables(snapshots)


def _index_clubs(pairings: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct (competition, club) keys and each pairing's home and away indices."""
    sides = pa.concat_tables(
        pairings.select(["competition", side]).rename_columns(_CLUB_KEYS)
        for side in ("home", "away")
    )
    competition, club = (
        column.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        for column in sides.columns
    )
    _, first_rows, ids = np.unique(
        competition << 32 | club, return_index=True, return_inverse=True
    )
    return sides.take(first_rows), ids.reshape(2, -1)


def _split_on_change(indices: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    return np.split(indices, np.flatnonzero(np.diff(values[indices])) + 1)


def _rate_by_joins(pairings: DataFrame, rules: EloRules) -> DataFrame:
    """Rate all competitions together in batches of rounds. Only the schedule is collected."""
    # Materialize in chronological order so each round reads only its own row groups.
    pairings = materialize(pairings.orderBy("season", "round_no", "home", "away"))
    schedule = sorted(pairings.select("season", "round_no").distinct().collect())
    sides = explode_sides(pairings).selectExpr("*", "if(is_home, home, away) AS club")
    ratings = create_small_df(pairings.sparkSession, [], _RATINGS_SCHEMA)
    snapshots = [ratings]
    scratch_dirs = cycle(
        [create_scratch_folder(pairings.sparkSession, "ratings") for _ in range(2)]
    )
    for season, rows in groupby(schedule, itemgetter(0)):
        season_df = sides.filter(col("season") == season)
        rounds = [row[1] for row in rows]
        for start in range(0, len(rounds), _ROUNDS_PER_WRITE):
            with scratch_scope():
                updated = _apply_rounds(
                    ratings, season_df, rounds[start:][:_ROUNDS_PER_WRITE], rules
                )
                ratings = materialize(updated, next(scratch_dirs))
        played = season_df.groupBy(*_CLUB_KEYS, "season").agg(
            F.sum("matches").alias("played")
        )
        snapshots.append(materialize(played.join(ratings, list(_CLUB_KEYS))))
    return union_all(snapshots)


def _apply_rounds(
    ratings: DataFrame, sides: DataFrame, rounds: Sequence[int], rules: EloRules
) -> DataFrame:
    """Return all ratings after the given rounds, recomputing only the clubs that play in them."""
    ratings = ratings.select(*_CLUB_KEYS, "rating")
    active = materialize(
        sides.filter(col("round_no").isin(rounds)).select(*_CLUB_KEYS).distinct()
    )
    current = active.join(ratings, list(_CLUB_KEYS), "left").fillna(
        rules.start, ["rating"]
    )
    for round_no in rounds:
        round_df = union_all([sides.filter(col("round_no") == round_no), active])
        current = _apply_round(current, round_df, rules)
    return ratings.join(active, list(_CLUB_KEYS), "left_anti").union(current)


def _apply_round(ratings: DataFrame, round_df: DataFrame, rules: EloRules) -> DataFrame:
    """Apply one round, reading ``ratings`` once so the query plan grows linearly across rounds."""
    rated = lookup_join(round_df, ratings, _CLUB_KEYS)
    # Each club also has a placeholder row, which carries its rating forward if it has no match.
    window = Window.partitionBy("competition", nvl("home", "club"), "away")
    home_rating = expr("max(if(is_home, rating, NULL))").over(window)
    away_rating = expr("max(if(is_home, NULL, rating))").over(window)
    residual = col("home_result") - col("matches") * rules.expectation(
        home_rating, away_rating
    )
    sides = rated.withColumn("surprise", expr("if(is_home, 1, -1)") * residual)
    rating_delta = zeroifnull(F.sum("surprise") / F.sum("matches")) * rules.k_factor
    return sides.groupBy(*_CLUB_KEYS).agg(
        (F.max("rating") + rating_delta).alias("rating")
    )
