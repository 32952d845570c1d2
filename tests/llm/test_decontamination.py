"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.frames import create_small_df
from matchlake.llm.decontamination import Benchmark
from matchlake.llm.tiling import greedy_tiles
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples


def make_benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(
        create_small_df(spark, enumerate(items), "item_id BIGINT, text STRING"),
        **options,
    )


def reference_greedy_tiling(text, item, min_match):
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for start in (
                index for index, word in enumerate(text) if word == item[item_start]
            ):
                pairs = zip(text[start:], item[item_start:])
                length = [*(a is not None and a == b for a, b in pairs), False].index(
                    False
                )
                best = max(best, (start, item_start, length), key=lambda tile: tile[2])
        start, item_start, length = best
        if length < min_match:
            return tiles
        text[start : start + length] = item[item_start : item_start + length] = [
            None
        ] * length
        tiles.append(best)


@settings(deadline=None)
@given(st.integers(), st.integers(1, 5), st.integers(1, 4))
def test_running_karp_rabin_matches_reference_greedy_tiling(
    seed, min_match, vocab_size
):
    rng = random.Random(seed)
    item = rng.choices(range(1, vocab_size + 1), k=rng.randrange(90))
    text = [
        word
        for _ in range(3)
        for word in item[rng.randrange(60) :][: rng.randrange(60)]
    ]
    actual = greedy_tiles(
        np.array(text, np.uint64), np.array(item, np.uint64), min_match
    )
    assert actual == reference_greedy_tiling(text, item, min_match)


@pytest.mark.parametrize("template_words", [0, 6, 30])
def test_leaks_match_brute_force_all_pairs_tiling(spark, template_words):
    rng = random.Random(template_words)
    template = corpus.random_words(rng, template_words)
    items = [template + corpus.random_words(rng, rng.randint(8, 25)) for _ in range(20)]
    docs = []
    for _ in range(30):
        item = rng.choice(items)
        boundaries = sorted([0, *rng.sample(range(len(item)), 3), len(item)])
        spans = [item[a:b] for a, b in zip(boundaries, boundaries[1:])]
        sampled = rng.sample(spans, rng.randint(2, 4))
        docs.append(
            sum(
                (span + corpus.random_words(rng, rng.randrange(3)) for span in sampled),
                [],
            )
        )

    expected = []
    for doc_id, words in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = sorted(reference_greedy_tiling(words, item, 4))
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, *map(list, zip(*tiles))))
    assert 0 < len({row[0] for row in expected}) < len(docs)
    docs_df = corpus.make_documents(spark, map(" ".join, docs))
    leaks = make_benchmark(spark, map(" ".join, items)).leaks(docs_df)
    tile_columns = ("tiles.start", "tiles.item_start", "tiles.length")
    assert_same_rows(
        leaks.select("doc_id", "item_id", "coverage", *tile_columns), expected
    )


def test_handles_edge_case_documents_and_items(spark):
    item = "Which river flows through Évora? The old Xarrama doesn't, quite."
    reordered = (
        "THE OLD XARRAMA DOESN’T — quite; so: which\u00a0river flows through ÉVORA"
    )
    rows = [
        (None, reordered),
        (None, "ok"),
        (1, None),
        (2, ""),
        (3, "which river flows through"),
    ]
    rows += [(4, "filler " * 300_000 + item)] * 2 + [(4, "too short")]
    benchmark = make_benchmark(spark, [None, "too short", item, item.upper(), ""])
    docs = corpus.with_clashing_columns(
        create_small_df(spark, rows, corpus.DOCS_SCHEMA)
    )

    clean = [(doc_id, False, 0, None, 0.0) for doc_id in (None, 1, 2, 3, 4)]
    assert_same_rows(
        benchmark.mark(docs), clean + [(n, True, 1, 2, 1.0) for n in (None, 4, 4)]
    )
    decontaminated = benchmark.drop_contaminated(docs)
    assert_same_rows(decontaminated.select("doc_id", "text"), [*rows[1:5], rows[-1]])
    corpus.assert_clashing_columns_kept(decontaminated)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_root
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    docs, items = (
        spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    passages = [normalize(row.text) for row in items.collect()]
    texts = {row.doc_id: normalize(row.text) for row in docs.collect()}
    expected = [
        (n,)
        for n, text in texts.items()
        if any(passage in text for passage in passages)
    ]
    assert expected
    assert (
        to_sorted_tuples(
            Benchmark(items).mark(docs).filter("contaminated").select("doc_id")
        )
        == expected
    )
