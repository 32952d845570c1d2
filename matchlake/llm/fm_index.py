"""An FM-index over one shard's passages, with vectorized search for batches of patterns.

Follows Ferragina and Manzini (2000). The text itself is not stored: the Burrows-Wheeler transform
is packed into a wavelet tree, using one bit per word per level.
"""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """An index of zero-terminated passages of 1-based word ids, with an origin id per position."""

    def __init__(self, words: np.ndarray, origins: np.ndarray) -> None:
        suffixes = _suffix_array(words)
        self._size = len(words)
        self._transform = _WaveletTree(words[suffixes - 1])
        self._origins = _RangeMinTree(origins[suffixes])

    def matching_statistics(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        origin_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``words[start:end]`` found in the index.

        Only occurrences with an origin below the pattern's entry in ``origin_limits`` count.
        Backward search prepends one word at a time and narrows the match's suffix array interval
        until it contains no such occurrence.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(starts < ends)
        bounds = np.tile([[0], [self._size]], len(active))
        while len(active):
            positions = ends[active] - lengths[active] - 1
            bounds = self._transform.sorted_places(words[positions], bounds)
            has_match = self._origins.any_below(*bounds, origin_limits[active])
            lengths[active[has_match]] += 1
            can_extend = has_match & (positions > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths


class _WaveletTree:
    """A pointerless wavelet tree, stored level by level as a wavelet matrix."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> shift & 1).astype(bool)
            padded = np.append(is_one, np.zeros(64 - len(is_one) % 64, bool))
            bits = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bits)
            block_ranks = np.cumsum(popcounts, dtype=np.int32) - popcounts
            zero_bit_symbols = symbols.compress(~is_one)
            self._levels.append((bits, block_ranks, len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(is_one)])

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position (the LF mapping).

        Levels start at the least significant bit, so traversing them is a stable radix sort.
        """
        for shift, (bits, block_ranks, num_zeros) in enumerate(self._levels):
            block = positions >> 6
            rank_in_block = np.bitwise_count(
                bits.take(block) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank1 = block_ranks.take(block) + rank_in_block
            rank0 = positions - rank1
            positions = rank0 + (symbols >> shift & 1) * (num_zeros + rank1 - rank0)
        return positions * (symbols >> len(self._levels) == 0)


class _RangeMinTree:
    """A segment tree storing the minimum of each aligned power-of-two range of an array."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values.astype(np.min_scalar_type(values.max()))]
        while len(level := self._levels[-1]) > 1:
            self._levels.append(np.minimum(level[:-1:2], level[1::2]))

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each ``values[low:high]`` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        for level in self._levels:
            pending = np.flatnonzero((low < high) & ~found[active])
            if not len(pending):
                break
            active = active[pending]
            low = low[pending]
            high = high[pending]
            found[active] = np.minimum(level[low], level[high - 1]) < limits[active]
            low, high = (low + 1) >> 1, high >> 1
        return found


def _suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each passage terminator gets a unique rank, which keeps the number of iterations low.
    """
    is_terminator = words == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, words + is_terminator.sum()
    )
    prefix_length = 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        suffixes = np.argsort(keys)
        is_new_key = np.diff(keys[suffixes], prepend=-1) != 0
        if is_new_key.all():
            return suffixes
        ranks[suffixes] = np.cumsum(is_new_key)
        prefix_length *= 2
