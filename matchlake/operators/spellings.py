"""Fuzzy matching that groups spelling variants of the same name, including typos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    overlay,
)

from matchlake.functions.text import fold_name
from matchlake.scaling import windows
from matchlake.scaling.components import with_connected_component
from matchlake.scaling.hot_groups import apply_within_groups
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import spread

# In shorter names, a one-character difference is too likely to indicate a different name.
MIN_TYPO_LENGTH = 8

# Normalized names are ASCII, so they never contain this character.
_WILDCARD = "¤"


def find_typo_edges(names: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return edges (``a``, ``b``) connecting ``folded`` names at edit distance 1 within a ``scope``.

    Each name is expanded into patterns by substituting or inserting a wildcard at each position.
    Two names are one edit apart if and only if they share a pattern. A pattern matches at most one
    name per ASCII character plus one without that character, and each is linked only to the name
    that sorts first.
    """
    candidates = spread(_filter_typo_candidates(names, scope), "folded")
    positions = candidates.selectExpr(
        "*", "explode(sequence(1, length(folded) + 1)) AS place"
    )
    patterns = array(
        *(overlay("folded", lit(_WILDCARD), "place", width) for width in (0, 1))
    )
    by_pattern = positions.withColumn("pattern", explode(patterns)).groupBy(
        *scope, "pattern"
    )
    shared = by_pattern.agg(collect_set("folded").alias("names")).filter(
        "size(names) > 1"
    )
    return shared.selectExpr("array_min(names) AS a", "explode(names) AS b")


def standardize_spellings(
    name_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each ``raw_name`` to a ``standard_name``, the most frequent spelling in its group.

    ``name_counts`` holds the ``occurrences`` of each spelling. Spellings are grouped if their
    normalized forms are equal, or are one edit apart and occur in the same ``scope``. Placeholders
    are excluded.
    """
    normalized = materialize(
        name_counts.withColumn("folded", fold_name(col("raw_name")))
    )
    valid = normalized.filter("folded != ''")
    spellings = valid.groupBy("raw_name", "folded").agg(
        F.sum("occurrences").alias("occurrences")
    )
    clustered = with_connected_component(
        spellings, "folded", find_typo_edges(valid, scope), "group"
    )
    aggregates = {
        "standard_name": expr("min_by(raw_name, struct(-occurrences, raw_name))"),
        "spellings": count("*"),
    }
    return windows.with_group_aggregates(clustered, ["group"], aggregates).select(
        "raw_name", "folded", "standard_name", "occurrences", "spellings"
    )


def club_spelling_groups(matches: DataFrame) -> DataFrame:
    """Group the spelling variants of home and away club names across all competitions."""
    names = matches.selectExpr("explode(array(home, away)) AS raw_name")
    return standardize_spellings(
        names.groupBy("raw_name").agg(count("*").alias("occurrences"))
    )


def _filter_typo_candidates(names: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return sufficiently long names that share a blocking key (first or last half) with another.

    One edit leaves either the first or the last half of the shorter name unchanged, so blocking
    misses no pair at edit distance 1.
    """
    eligible = names.filter(length("folded") >= MIN_TYPO_LENGTH).select(
        *scope, "folded"
    )
    block_keys = [*scope, "shorter", "side", "half"]

    def explode_halves(df: DataFrame) -> DataFrame:
        with_lengths = df.distinct().selectExpr(
            "*", "explode(array(length(folded) - 1, length(folded))) AS shorter"
        )
        return with_lengths.selectExpr(
            "*",
            """posexplode(array(left(folded, shorter div 2), right(folded, shorter div 2)))
               AS (side, half)""",
        )

    def filter_shared(counts: DataFrame) -> DataFrame:
        return counts.filter("n > 1").select(*scope, "folded").distinct()

    def filter_in_task(df: DataFrame) -> DataFrame:
        block_size = count("*").over(Window.partitionBy(*block_keys))
        return filter_shared(explode_halves(df).withColumn("n", block_size))

    def filter_distributed(df: DataFrame) -> DataFrame:
        return filter_shared(
            windows.with_group_aggregates(
                explode_halves(df), block_keys, {"n": count("*")}
            )
        )

    if scope:
        return apply_within_groups(eligible, scope, filter_in_task, filter_distributed)
    return filter_distributed(eligible)
