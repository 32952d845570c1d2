import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from matchlake.frames import create_small_df
from matchlake.llm import mixing
from matchlake.session import session_settings
from tests.llm import corpus
from tests.support import AT_SCALE_SETTINGS, assert_same_rows, to_sorted_tuples

SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
TEXTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING, n_chars BIGINT"


def reference_mixture_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(
    "settings", [{}, {**AT_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "3"}]
)
def test_plan_mix_matches_sequential_reference(spark, settings):
    rng = random.Random(4)
    counts = {
        "hot": 500,
        "B": 70,
        "a": 60,
        "b": 3,
        "é": 25,
        "": 90,
        "\U0001f600": 40,
        None: 8,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, rng.choice([0, 1, 5, 40, 300])) for n, source in enumerate(sources)
    ]
    docs = create_small_df(spark, [*rows, (-1, "wordless", 0)], SIZES_SCHEMA)

    rows_by_source = defaultdict(list)
    for row in docs.orderBy(xxhash64(lit(0), "doc_id")).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    expected = []
    for source, target in reference_mixture_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        remaining, taken = math.floor(target + 0.5), Counter()
        for row in rows_by_source[source] * 3:
            taken[row] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
        expected += [
            (*row, sizes[source], float(target), taken[row])
            for row in rows_by_source[source]
        ]

    with session_settings(spark, settings):
        plan = mixing.plan_mix(docs, mixing.cyclic_weights([1, 2, 3]), col("size"))
        assert_same_rows(plan, expected)


def test_budget_above_all_caps_uses_max_epochs_of_listed_sources(spark):
    rows = [
        (1, "a", 10),
        (2, None, 5),
        (3, "unlisted", 7),
        (4, "a", None),
        (5, "a", -3),
    ]
    weights = mixing.explicit_weights({"a": 0.1, None: 5.0, "absent": 9.0})
    plan = mixing.plan_mix(
        create_small_df(spark, rows, SIZES_SCHEMA), weights, col("size"), budget=10**12
    )
    assert to_sorted_tuples(plan.select("doc_id", "taken")) == [
        (1, 30),
        (2, 15),
        (3, 0),
        (4, 0),
        (5, 0),
    ]


def test_mix_corpus_upsamples_and_truncates_texts(spark):
    long_text = "x " * 100_000
    rows = [(1, "a", " one\ttwo  three", 15), (2, "a", None, None)]
    df = create_small_df(
        spark, rows + [(None, "b", long_text, 200_000)] * 2, TEXTS_SCHEMA
    )
    docs = corpus.with_clashing_columns(df.withColumn("size", lit(-1)))
    weights = mixing.explicit_weights({"a": 8, "b": 150_000})
    mixed = mixing.mix_corpus(docs, weights, length="n_chars", budget=150_008)
    assert mixed.dtypes == docs.dtypes
    assert to_sorted_tuples(mixed.select("doc_id", "text", "n_chars")) == [
        (None, long_text[:99_999], 99_999),
        (None, long_text, 200_000),
        (1, " one\ttwo", 8),
        *[(1, " one\ttwo  three", 15)] * 2,
    ]
    corpus.assert_clashing_columns_kept(mixed)


def test_mix_corpus_shuffles_text_column_once(spark, at_scale):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "hex(id) AS text"
    )
    assert (
        corpus.count_text_shuffles(mixing.mix_corpus(docs, mixing.cyclic_weights([1])))
        == 1
    )
