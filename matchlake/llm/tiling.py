"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from matchlake.llm import arrays

_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A span of words shared by a text and an item that overlaps no other tile in either."""

    start: int
    item_start: int
    length: int


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two sequences of word hashes, longest match first, then by item and text position.

    Each scan finds matches of at least the current search length. That length increases when a
    much longer match is found and is halved when no matches remain.
    """
    text_unmarked = np.ones(len(text), bool)
    item_unmarked = np.ones(len(item), bool)
    tiles = []
    search_len = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        matches = _longest_matches(text, item, text_unmarked, item_unmarked, search_len)
        if not matches:
            if search_len == min_match:
                return tiles
            search_len = max(min_match, search_len // 2)
        elif matches[0].length > 2 * search_len:
            search_len = matches[0].length
        else:
            for match in matches:
                text_mask = text_unmarked[match.start : match.start + match.length]
                item_mask = item_unmarked[
                    match.item_start : match.item_start + match.length
                ]
                if text_mask.all() and item_mask.all():
                    text_mask[:], item_mask[:] = False, False
                    tiles.append(match)


def _longest_matches(
    text: np.ndarray,
    item: np.ndarray,
    text_unmarked: np.ndarray,
    item_unmarked: np.ndarray,
    search_len: int,
) -> list[Tile]:
    """Return the longest matches of unmarked words, or the first longer than ``2 * search_len``."""
    item_starts, item_hashes = _unmarked_ngrams(item, item_unmarked, search_len)
    text_starts, text_hashes = _unmarked_ngrams(text, text_unmarked, search_len)
    shared = np.isin(text_hashes, item_hashes)
    starts_by_hash = defaultdict(list)
    for start, ngram_hash in zip(
        text_starts[shared].tolist(), text_hashes[shared].tolist(), strict=True
    ):
        starts_by_hash[ngram_hash].append(start)

    longest: list[Tile] = []
    for item_start, ngram_hash in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        for start in starts_by_hash.get(ngram_hash, ()):
            max_len = min(len(text) - start, len(item) - item_start)
            text_span = slice(start, start + max_len)
            item_span = slice(item_start, item_start + max_len)
            equal = (
                (text[text_span] == item[item_span])
                & text_unmarked[text_span]
                & item_unmarked[item_span]
            )
            match = Tile(
                start, item_start, max_len if equal.all() else int(equal.argmin())
            )
            if match.length > 2 * search_len:
                return [match]
            best_len = longest[0].length if longest else search_len
            if match.length > best_len:
                longest = [match]
            elif match.length == best_len:
                longest.append(match)
    return longest


def _unmarked_ngrams(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and Karp-Rabin hash of every n-gram with no marked words."""
    marked_cumsum = np.insert(np.cumsum(~unmarked), 0, 0)
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return starts, arrays.ngram_hashes(words, length)[starts]
