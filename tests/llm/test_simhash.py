import random
from itertools import combinations

import pytest
import xxhash

from matchlake.frames import create_small_df
from matchlake.llm import simhash
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = corpus.words_of(corpus.lower_ascii(text))
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def pairs_within_hamming_distance(fingerprints, distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def reference_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*corpus.EDGE_CASE_TEXTS, "a b c d " * 20_000]
    for _ in range(12):
        words = corpus.random_words(rng, 300)
        for _ in range(8):
            words[rng.randrange(len(words))] = "EDITED"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        len(texts), pairs_within_hamming_distance(fingerprints, 4)
    )
    assert len(set(roots)) < len(set(fingerprints))
    marked_df = simhash.mark_near_duplicates(corpus.make_documents(spark, texts))
    assert_same_rows(marked_df, zip(range(len(texts)), fingerprints, roots))


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 1024), (4, 8), (1, 16), (6, 32), (7, 64)]
)
def test_spanning_edges_preserve_components_in_skewed_buckets(
    spark, distance, block_rows
):
    rng, unsigned_fingerprints = random.Random(distance), set()
    cluster_center = rng.getrandbits(64)
    for _ in range(300):
        unsigned_fingerprints.add(
            cluster_center
            ^ sum(1 << bit for bit in rng.sample(range(64), distance // 2 + 1))
        )
    # Worst case: putting each flipped bit in a different byte leaves the fewest matching bytes.
    for byte_indices in (
        *combinations(range(8), distance),
        *combinations(range(8), distance + 1),
    ):
        base = rng.getrandbits(64)
        unsigned_fingerprints |= {
            base,
            base ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices),
        }
    fingerprints = [to_signed_int64(bits) for bits in unsigned_fingerprints]

    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint BIGINT")
    edges = to_sorted_tuples(
        simhash.find_spanning_edges(fingerprints_df, distance, block_rows)
    )
    indexed_edges = [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    expected = reference_connected_components(
        len(fingerprints), pairs_within_hamming_distance(fingerprints, distance)
    )
    assert reference_connected_components(len(fingerprints), indexed_edges) == expected


def test_keeps_one_original_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (9, "a b"),
        (None, "c"),
        (7, "d"),
        (3, None),
    ]
    docs_df = corpus.with_clashing_columns(
        create_small_df(spark, [*rows, (4, " ")], corpus.DOCS_SCHEMA)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (3, None),
        (7, "A  b"),
        (7, "d"),
    ]
    corpus.assert_clashing_columns_kept(deduplicated_df)


def test_rejects_distance_too_large_to_guarantee_matching_byte(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        simhash.find_spanning_edges(create_small_df(spark, [], "fingerprint BIGINT"), 8)


def test_drop_near_duplicates_shuffles_text_once(spark, at_scale):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
    assert corpus.count_text_shuffles(simhash.drop_near_duplicates(docs_df)) == 1
