"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). The first level stores the member keys. The second stores
the first level's false positives from the universe, the third stores the member keys that are false
positives of the second, and so on until a level has none. A membership test is then a plain column
expression that needs no join or shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from matchlake.llm.columns import collection_literal
from matchlake.scaling.scratch import materialize, scratch_scope

# Levels are serialized with the tasks, so each is capped at 16 MB. A fuller level has a higher
# false positive rate, which later levels correct as long as it has at least two bits per key.
MAX_LEVEL_BITS = 1 << 27
_MIN_BITS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``depth`` salts the hashes so levels have independent false positives."""

    depth: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, error_rate: float, depth: int
    ) -> "BloomFilter":
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        if num_keys * _MIN_BITS_PER_KEY > MAX_LEVEL_BITS:
            raise ValueError(
                f"{num_keys} keys do not fit a level of {MAX_LEVEL_BITS} bits."
            )
        num_bits = min(
            -num_keys * math.log(error_rate) / math.log(2) ** 2, MAX_LEVEL_BITS
        )
        num_words = max(1, math.ceil(num_bits / 64))
        num_hashes = max(1, round(num_bits / num_keys * math.log(2)))
        positions = keys.select(
            "key", explode(_index_array(num_hashes)).alias("number")
        ).select(
            _bit_position(col("key"), depth, col("number"), num_words).alias("place")
        )
        bit_mask = expr("shiftleft(1L, place % 64)")
        words_by_index = dict(
            positions.groupBy(shiftright("place", 6)).agg(bit_or(bit_mask)).collect()
        )
        return cls(
            depth,
            num_hashes,
            [words_by_index.get(index, 0) for index in range(num_words)],
        )

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. There are no false negatives."""
        words = collection_literal(self.words, "ARRAY<BIGINT>")

        def is_bit_set(number: Column) -> Column:
            position = _bit_position(key, self.depth, number, len(self.words))
            return bit_get(words[shiftright(position, 6)], position % 64) == 1

        return forall(_index_array(self.hashes), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade in which each level stores the previous level's false positives."""

    levels: list[BloomFilter]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, error_rate: float = 0.05
    ) -> "Cascade":
        """Build a cascade that is exact for every value in the ``key`` column of both DataFrames.

        The universe is scanned twice and may contain duplicates. The first level is sized to give
        about as many false positives as there are members, so the cascade grows only
        logarithmically with the universe, and only keys that pass that level are shuffled.
        """
        levels: list[BloomFilter] = []
        with scratch_scope():
            included, excluded = materialize(members.distinct()), universe
            while num_keys := included.count():
                level_error_rate = error_rate
                if not levels:
                    universe_size = universe.agg(
                        approx_count_distinct(xxhash64("key"))
                    ).first()[0]
                    level_error_rate = min(
                        level_error_rate, num_keys / max(universe_size, 1)
                    )
                levels.append(
                    BloomFilter.of(included, num_keys, level_error_rate, len(levels))
                )
                false_positives = (
                    excluded.filter(levels[-1].passes(col("key")))
                    .distinct()
                    .subtract(included)
                )
                included, excluded = materialize(false_positives), included
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Keys outside the universe may give false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _index_array(count: int) -> Column:
    return collection_literal(list(range(count)), "ARRAY<INT>")


def _bit_position(key: Column, depth: int, number: Column, words: int) -> Column:
    return pmod(xxhash64(lit(depth), number, key), words * 64).cast("int")
