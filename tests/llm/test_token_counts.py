import os
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from matchlake.llm.token_counts import ChunkCounter, count_tokens, count_tokens_chunked
from tests.llm import corpus
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"the a I 'll 's 're ' é e\u0301 😀 漢字 12 3 . !!! < | > <| |> endoftext <|endoftext|>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\r\n\r\n",
        "\t",
        "\u00a0",
        " " * 70,
        "ab" * 60,
        "9" * 90,
        "=" * 80,
    ],
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(st.integers(), st.integers(1, 70), st.integers(0, 90))
def test_chunked_counts_match_full_tokenization(name, seed, overlap, extra_chars):
    text = "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=80))
    n_tokens, _ = count_tokens_chunked(
        ChunkCounter(tokenizer(name)), text, overlap + extra_chars, overlap
    )
    assert n_tokens == len(tokenizer(name).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_counts_match_full_tokenization(name):
    rng = random.Random(3)
    counter = ChunkCounter(tokenizer(name))
    fragments = [
        *TEXT_FRAGMENTS,
        *" " * 12,
        *"\x00\x1c\x85\u1680\u180e\u2003\u200b\u2028\u3000\ufeff",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert counter.count(text) == len(
            tokenizer(name).encode(text, add_special_tokens=False)
        )


@pytest.mark.parametrize(
    "added", [AddedToken("two words"), AddedToken("two", rstrip=True)]
)
def test_counts_added_tokens_that_span_whitespace(added):
    extended_tokenizer = Tokenizer.from_file(tokenizer_path())
    extended_tokenizer.add_tokens([added])
    text = "just two words, or two   more"
    assert ChunkCounter(extended_tokenizer).count(text) == len(
        extended_tokenizer.encode(text)
    )


def test_chunk_overlap_expands_for_long_word():
    text = "some words " * 18 + "ab" * 700 + " more words" * 60
    n_tokens, n_chunks = count_tokens_chunked(ChunkCounter(tokenizer()), text, 200, 64)
    assert n_tokens == len(tokenizer().encode(text))
    assert 1 < n_chunks < len(text) // 200


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark):
    long_text = " ".join(corpus.random_words(random.Random(9), 40_000))
    texts = [*corpus.EDGE_CASE_TEXTS, "a<|endoftext|>b", long_text, long_text]
    docs_df = corpus.with_clashing_columns(corpus.make_documents(spark, texts))
    counts_df = count_tokens(docs_df, tokenizer_path())
    expected_counts = [len(tokenizer().encode(text or "")) for text in texts]
    expected = [
        (doc_id, expected_counts[doc_id], text == long_text)
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        counts_df.selectExpr("doc_id", "n_tokens", "n_chunks > 1"), expected
    )
    corpus.assert_clashing_columns_kept(counts_df)


def test_missing_tokenizer_raises_before_any_job_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        count_tokens(corpus.make_documents(spark, []), str(tmp_path / "absent.json"))
