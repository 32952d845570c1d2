import hashlib
import random
import re
from collections import defaultdict

import pytest

from matchlake.frames import create_small_df
from matchlake.llm import exact_dedup
from matchlake.llm.exact_dedup import drop_duplicates, mark_duplicates
from matchlake.session import session_settings
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("ranges", [1, 23])
def test_duplicate_groups_are_independent_of_range_partitioning(spark, ranges):
    rng = random.Random(1)
    long_text = "word " * 200_000
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_text + "a",
        long_text + "b",
        long_text + "\ta",
    ]
    texts += ["the hot text"] * 300
    texts += [f"{'same start ' * 9}{rng.randrange(60)}" for _ in range(300)]
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        assert_same_rows(
            mark_duplicates(corpus.make_documents(spark, texts)),
            brute_force_dedup(texts),
        )


def test_skewed_group_is_distributed_by_one_jvm_only_shuffle(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: materialized.append(df) or df
    )
    mark_duplicates(spark.range(8000).selectExpr("id AS doc_id", "'one text' AS text"))
    assert corpus.assert_jvm_only_plan(materialized[0]).count("Exchange") == 1
    assert (
        max(size for _, size in materialized[0].groupBy("range").count().collect())
        < 2000
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (None, "b"), (None, "b"), (5, "c")]
    marked = mark_duplicates(create_small_df(spark, rows, corpus.DOCS_SCHEMA)).drop(
        "text_sha256"
    )
    expected = [(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, False), (5, 5, 1, True)]
    assert_same_rows(marked, [*expected, (None, None, 2, True), (None, None, 2, False)])


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, ["a \n b", "a b", None, ""])
    )
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == [
        (0, "a \n b"),
        (2, None),
    ]
    corpus.assert_clashing_columns_kept(deduplicated)
