import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import arrays


@settings(deadline=None)
@given(st.lists(st.text("abé\0 \n"), min_size=1), st.integers(1, 30))
def test_word_and_ngram_hashes_are_consistent_across_block_boundaries(
    texts, block_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "_TEXT_BYTES", block_bytes)
        hashes, offsets = arrays.word_hashes(pa.array(["skipped", *texts])[1:], b" \n")
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    bigrams = list(zip(words, words[1:]))
    for keys, values in ((words, hashes), (bigrams, arrays.ngram_hashes(hashes, 2))):
        assert (
            len(set(keys))
            == len(set(values))
            == len(set(zip(keys, values, strict=True)))
        )


@settings(deadline=None)
@given(st.lists(st.integers(-3, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(
    keys, batch_rows, target_rows
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = arrays.rebatch_by_key(table.to_batches(batch_rows), "key", target_rows)
    groups = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))
