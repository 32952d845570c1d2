"""Arrow and NumPy steps that the corpus operators share inside their tasks."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Array work takes some fifty bytes per byte of text, so it is done in blocks of this size.
_TEXT_BYTES = 1 << 19

# An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs whose sizes exceed ``limit`` by less than one item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that bound the memory of the work on them."""
    return runs(np.diff(_text_bytes(texts)[1]), _TEXT_BYTES)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by an integer key after ``rows`` of them and the rest of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > rows:
            rest = pa.concat_batches(held)
            keys, start = rest[key].to_numpy(), 0
            while start + rows < len(keys) and keys[start + rows - 1] != keys[-1]:
                end = int(np.searchsorted(keys, keys[start + rows - 1], side="right"))
                yield rest[start:end]
                start = end
            held = [rest[start:]]
    if any(map(len, held)):
        yield pa.concat_batches(held)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def text_blocks(
    texts: pa.Array, separators: bytes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 of texts without nulls, in blocks that start and end with a separator.

    Each block comes with the offsets of the separators that were put between the texts, counted
    from its own start. A very long text takes several blocks, and no word is cut.
    """
    data, bounds = _text_bytes(texts)
    data = np.insert(data, bounds, separators[0])
    bounds = bounds + np.arange(len(bounds))
    separator = re.compile(b"[%s]" % re.escape(separators))
    start = 0
    while start < bounds[-1]:
        end = separator.search(data, min(start + _TEXT_BYTES, bounds[-1])).start()
        yield data[start : end + 1], bounds - start
        start = end


def word_hashes(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of bytes between separators, and the offsets between the texts."""
    hashes = []
    offsets = np.zeros(len(texts) + 1, np.int64)
    for data, bounds in text_blocks(texts, separators):
        in_word = np.isin(np.arange(256), list(separators), invert=True).take(data)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        # No byte of UTF-8 inverts to zero, which would add nothing to a hash.
        sums = np.cumsum(~data * _powers(_BASE, len(data)))
        hashes.append(
            (sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(data))[starts]
        )
        offsets += np.searchsorted(starts, bounds)
    return _mix_hashes(np.concatenate(hashes)), offsets


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``length`` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    sums = np.insert(np.cumsum(hashes * _powers(_BASE, len(hashes))), 0, 0)
    return _mix_hashes((sums[length:] - sums[:count]) * _powers(_INVERSE, count))


def ngram_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the first word of every run of ``length`` words that lies within one text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ranges(offsets[:-1], counts)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow list for each pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)
