import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.frames import create_small_df
from matchlake.llm import substring_dedup
from matchlake.llm.fm_index import FMIndex
from matchlake.llm.substring_dedup import remove_repeats
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_dedup(texts, window):
    seen, rows = set(), []
    for doc_id, words in enumerate(map(corpus.words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), kept_text))
    return rows


@settings(deadline=None)
@given(
    st.lists(st.text("\x01\x02\x03", min_size=1), min_size=1, max_size=9),
    st.text("\x01\x02\x03\x04", max_size=12),
    st.integers(0, 9),
)
def test_matching_statistics_match_brute_force(passages, query, origin_limit):
    def encode(text):
        return np.array(list(text.encode()), np.int32)

    origins = np.repeat(
        np.arange(len(passages)), [len(passage) + 1 for passage in passages]
    )
    index = FMIndex(encode("\0".join(passages) + "\0"), origins)
    ends = np.arange(len(query) + 1)
    actual = index.matching_statistics(
        encode(query), 0 * ends, ends, np.full(len(ends), origin_limit)
    )
    prior_text = "\0".join(passages[:origin_limit])
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in prior_text)
        for end in ends
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_passages"), [(20, 5000), (20, 4), (7, 3), (1, 50)]
)
def test_matches_brute_force_with_and_without_salting(spark, window, shard_passages):
    rng = random.Random(window)
    shared_words = corpus.random_words(rng, 70)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a " * 300,
        "a b c " * 40,
        " ".join(corpus.random_words(rng, 30_000) * 2),
    ]
    for _ in range(60):
        start = rng.randrange(50)
        passage = shared_words[
            start : start + rng.choice([window - 1, window, window + 1, 55])
        ]
        words = [
            *corpus.random_words(rng, rng.randrange(30), 2),
            *passage,
            *corpus.random_words(rng, 9, 2),
        ]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    rng.shuffle(texts)
    deduplicated_df = remove_repeats(
        corpus.make_documents(spark, texts),
        window=window,
        shard_passages=shard_passages,
    )
    assert_same_rows(
        deduplicated_df.drop("text", "spans"), brute_force_dedup(texts, window)
    )


def test_shard_size_is_bounded_for_heavily_duplicated_passage(spark, monkeypatch):
    max_shard_sizes = []
    original_search_shards = substring_dedup._search_shards

    def spy_search_shards(passages_df, *args):
        max_shard_sizes.append(
            max(count for _, count in passages_df.groupBy("route").count().collect())
        )
        return original_search_shards(passages_df, *args)

    monkeypatch.setattr(substring_dedup, "_search_shards", spy_search_shards)
    texts = [f"own{i} all of them say this" for i in range(3000)]
    deduplicated_df = remove_repeats(
        corpus.make_documents(spark, texts), window=5, shard_passages=16
    )
    assert_same_rows(deduplicated_df.drop("text", "spans"), brute_force_dedup(texts, 5))
    assert max(max_shard_sizes) <= 3 * 16


def test_spans_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c x"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (3, "y a b c z c d e"),
    ]
    docs_df = corpus.with_clashing_columns(
        create_small_df(spark, rows, corpus.DOCS_SCHEMA)
    )
    deduplicated_df = remove_repeats(docs_df, window=3)
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "spans.start", "spans.end", "kept_text")
    ) == [
        (None, [0], [3], "x"),
        *[(2, [], [], "a b c d e")] * 2,
        (3, [1, 5], [4, 8], "y z"),
    ]
    corpus.assert_clashing_columns_kept(deduplicated_df)
