"""Tests for language identification. The two toy languages and all addresses are synthetic."""

import random

import pytest

from matchlake.frames import create_small_df
from matchlake.llm import language_id
from matchlake.llm.language_id import fit_language_model, identify_languages
from matchlake.llm.queries import read_corpus
from tests.llm import corpus
from tests.support import to_sorted_tuples

EVIDENCE_SCHEMA = "doc_id BIGINT, text STRING, host STRING, declared STRING"
AA = "kala maka lama " * 9
BB = "tiro rito roti " * 9
BOTH = "sun"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(AA + BOTH, "aa"), (BB + BOTH, "bb"), ("zzz", None), (None, "aa")]
    return fit_language_model(create_small_df(spark, rows, "text STRING, lang STRING"))


def run_language_id(spark, model, rows, **settings):
    docs = create_small_df(
        spark, [(n, *row) for n, row in enumerate(rows)], EVIDENCE_SCHEMA
    )
    predictions = identify_languages(
        docs, model, host="host", declared="declared", **settings
    )
    return predictions.orderBy("doc_id").collect()


def test_accuracy_on_held_out_documents_and_pages(spark, data_root):
    docs = read_corpus(spark, str(data_root / "sf0.01"))
    model = fit_language_model(docs.filter("doc_id % 2 = 0"), sample_rows=100)
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), model, ["lang", "n_chars"]
    ).collect()
    assert sum(row.language == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )
    assert all(row.accepted for row in predictions if row.n_chars > 200)

    pages = read_corpus(spark, str(data_root / "sf0.01"), "pages")
    features = pages.withColumns(language_id.extract_page_features())
    predictions = identify_languages(
        features, model, ["url"], host="host", declared="declared"
    ).collect()
    fused_correct = sum(f"/{row.language}/" in row.url for row in predictions)
    assert fused_correct >= max(
        0.9 * len(predictions),
        sum(f"/{row.text_language}/" in row.url for row in predictions),
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    cases = {
        (BOTH, "new.org", "bb"): "bb",
        (BOTH, "other.org", "aa"): "aa",
        (BOTH, "unseen.bb", None): "bb",
        (BOTH, "shop.b-firm.com", None): "bb",
        (BOTH, "abroad.b-firm.com", None): "aa",
        (AA, "one.bb", "bb"): "aa",
    }
    unambiguous = [(AA, "one.aa", "aa")] * 90 + [
        (BB, "one.bb", "bb"),
        (BB, "www.b-firm.com", None),
    ] * 30
    unambiguous += [(AA, "a-firm.com", None)] * 60 + [
        (AA, "abroad.b-firm.com", None)
    ] * 10
    predictions = run_language_id(spark, model, [*cases, *unambiguous])
    assert [row.language for row in predictions[: len(cases)]] == list(cases.values())


def test_host_prior_uses_hierarchical_smoothing(spark, model):
    rows = [
        (BOTH, "x.d.s", None),
        (BB, "x.d.s", None),
        (BB, "y.d.s", None),
        (AA, "e.s", None),
    ]
    prior = [1 / 3] * 3
    for votes in ([0, 2, 0], [0, 1, 0], [0, 0, 1], [0, 0, 1]):
        prior = [
            (count + 2 * prob) / (sum(votes) + 2) for count, prob in zip(votes, prior)
        ]
    prediction = run_language_id(
        spark, model, rows + [(AA, "far.t", None)] * 2, smoothing=2.0
    )[0]
    assert prediction.language == "bb"
    assert prediction.confidence == pytest.approx(
        prior[2] / (prior[1] + prior[2]), abs=1e-3
    )


def test_texts_without_a_known_language_are_rejected(spark, model):
    noise = "".join(random.Random(7).choices("qwxzvbjf ", k=500))
    texts = [None, "", "12 34 !!! — …", noise, "漢字" * 30]
    rows = [(text, None, "aa") for text in [*texts, AA.upper() * 9999, BB]]
    predictions = run_language_id(spark, model, rows, wanted=["aa"])
    assert [(row.language, row.accepted) for row in predictions] == [
        *[("und", False)] * len(texts),
        ("aa", True),
        ("bb", False),
    ]


def test_filter_preserves_accepted_rows_with_null_or_duplicate_ids(spark, model):
    rows = [
        (None, AA, None),
        (None, "?", None),
        (1, BB, "s"),
        (1, BB, "s"),
        (1, None, "s"),
    ]
    docs = corpus.with_clashing_columns(
        create_small_df(spark, rows, f"{corpus.DOCS_SCHEMA}, source STRING")
    )
    filtered = language_id.filter_by_language(docs, model)
    assert to_sorted_tuples(filtered.select("doc_id", "text")) == [
        (None, AA),
        (1, BB),
        (1, BB),
    ]
    corpus.assert_clashing_columns_kept(filtered)
