"""Near-duplicate detection with SimHash and a byte-position inverted index.

Two 64-bit fingerprints that differ in at most k bits agree in at least 8 - k of their eight bytes.
The index has a posting list of fingerprints for each position and byte value. Pairs that share at
least 8 - k posting lists are candidates, and are verified by Hamming distance.

A single global index would put 1/256 of the corpus in each posting list. It is therefore
partitioned into *buckets* (the ``cell`` column) by the first bytes that a pair shares. Those bytes
count towards the threshold, and each bucket indexes the positions after them. Fingerprints are
deduplicated before indexing. A skewed bucket, such as one from a large near-duplicate cluster, is
split into blocks that are compared pairwise. Tasks return a spanning forest instead of all matching
pairs, which preserves connectivity.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode_outer,
    expr,
    inline,
    isnull,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from matchlake.llm import arrays
from matchlake.llm.columns import collection_literal, or_empty
from matchlake.llm.rows import (
    document_key,
    pack_rows,
    row_hash,
    checkpoint_to_scratch,
    unpack_rows,
)
from matchlake.scaling.components import union_components, with_connected_component
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize

HASH_SEED = 42

_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_ROW_BATCH_SIZE = 50_000
_PAIR_COUNT_BATCH_SIZE = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a ``BIGINT``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("BIGINT")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(or_empty(text).cast("binary"))


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, or null if all of its ids are null.

    Null and empty texts are matched like any other, and long texts are not truncated. Duplicate
    rows each get a result. Empty input gives empty output. Other columns are ignored, regardless
    of their names.
    """
    marked = _with_representatives(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return marked.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep one unmodified copy of the row with the smallest id in each near-duplicate component."""
    marked = _with_representatives(
        docs, id_column, text_column, shingle_words, max_distance
    )
    representatives = marked.filter("document = leader").select("document")
    # Match the join key's type exactly so the window and the join share one shuffle of the texts.
    key = document_key(id_column, text_column).cast(
        representatives.schema["document"].dataType
    )
    row_num = row_number().over(Window.partitionBy("document").orderBy(row_hash()))
    deduped = (
        pack_rows(docs, document=key).withColumn("copy", row_num).filter("copy = 1")
    )
    return unpack_rows(deduped.join(representatives, "document", "left_semi"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    ``block_rows`` bounds the work per tile of the index and does not affect connectivity.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("Shared bytes are only guaranteed for distances from 0 to 7.")
    min_shared = _BYTES - max_distance
    # Bucket on a third byte to keep posting lists short when two would overfill the average bucket.
    key_bytes = min(
        2 if fingerprints.count() < 256**2 * block_rows // 2 else 3, min_shared - 1
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in arrays.rebatch_by_key(batches, "tile", _BUCKET_ROW_BATCH_SIZE):
            yield _build_spanning_forest(tiles, min_shared - key_bytes, max_distance)

    tiles = _split_into_tiles(
        _assign_buckets(fingerprints, key_bytes, max_distance), block_rows
    )
    ordered = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return checkpoint_to_scratch(
        ordered.mapInArrow(find_edges, "a BIGINT, b BIGINT").distinct()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _with_representatives(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and component representative's key."""
    hashed_docs = materialize(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    min_key = F.min(struct(isnull("document.id").alias("unnamed"), "document"))
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    members = materialize(
        with_connected_component(fingerprints, "fingerprint", edges, "component")
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    lookup = lookup_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(hashed_docs, lookup, ["fingerprint"])


def _assign_buckets(
    fingerprints: DataFrame, key_bytes: int, max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per possible set of first shared byte positions."""
    masks = [
        {
            "mask": sum(0xFF << 8 * pos for pos in positions),
            "last": max(positions, default=-1),
        }
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    schema = "ARRAY<STRUCT<mask: BIGINT, last: TINYINT>>"
    exploded = fingerprints.select(
        "fingerprint", inline(collection_literal(masks, schema))
    )
    return exploded.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS cell", "last", "fingerprint"
    )


def _split_into_tiles(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Split skewed buckets into one tile per pair of blocks. Other buckets form one tile each."""
    block_counts = buckets.groupBy("cell").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    skewed_buckets = checkpoint_to_scratch(block_counts.filter("blocks > 2"))
    with_block = buckets.join(skewed_buckets, "cell", "left").withColumn(
        "block", pmod(xxhash64("fingerprint"), "blocks")
    )
    other_blocks = expr("array_remove(sequence(0, blocks - 1), block)")
    return with_block.withColumn("other", explode_outer(other_blocks)).selectExpr(
        "xxhash64(cell, least(block, other), greatest(block, other)) AS tile",
        "last",
        "fingerprint",
    )


def _build_spanning_forest(
    tiles: pa.RecordBatch, min_shared: int, max_distance: int
) -> pa.RecordBatch:
    """Verify the pairs that pass the count filter, and connect each fingerprint to its root."""
    fingerprints = tiles["fingerprint"].to_numpy()
    roots = np.arange(len(fingerprints))
    for a, b, shared_counts in _count_shared_postings(tiles):
        a = a[shared_counts >= min_shared]
        b = b[shared_counts >= min_shared]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = union_components(roots, a[is_match], b[is_match])
    non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
    )


def _count_shared_postings(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs and the number of posting lists each pair shares."""
    tile_ids = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    row_ids, byte_positions = np.nonzero(
        np.arange(_BYTES) > tiles["last"].to_numpy()[:, None]
    )
    byte_values = tiles["fingerprint"].to_numpy()[row_ids] >> 8 * byte_positions & 0xFF
    terms = (tile_ids[row_ids] * _BYTES + byte_positions) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    postings = row_ids[order]
    next_offsets = np.argsort(order) + 1
    pair_counts = np.searchsorted(terms[order], terms, side="right") - next_offsets
    for chunk in arrays.runs(np.bincount(row_ids, pair_counts), _PAIR_COUNT_BATCH_SIZE):
        entries = slice(*np.searchsorted(row_ids, [chunk.start, chunk.stop]))
        a = np.repeat(row_ids[entries], pair_counts[entries])
        b = postings[arrays.ranges(next_offsets[entries], pair_counts[entries])]
        pairs, shared_counts = np.unique(a * len(tiles) + b, return_counts=True)
        yield *np.divmod(pairs, len(tiles)), shared_counts
