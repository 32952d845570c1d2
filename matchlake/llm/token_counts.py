"""Exact token counts in bounded memory, by encoding long texts in overlapping chunks.

A tokenizer uses roughly 100 bytes of memory per input byte, and splitting a text changes the tokens
near the split. Chunks therefore overlap and are merged at a *stable boundary*: an offset where both
chunks start a pre-token and that is far enough from both chunk edges.

The first chunk is correct up to a margin before its end, because the margin covers both the
pre-tokenizer's lookahead and the longest special token. The full text therefore also starts a
pre-token at the boundary. The pre-tokenizer has no lookbehind and token merges never cross
pre-tokens, so the second chunk is correct from there on. If the overlap has no stable boundary
(e.g. inside a very long word), it is extended until it has one or reaches the end of the text.

Texts that fit in one chunk need no offsets. For these, each task caches per-word token counts if
the tokenizer configuration guarantees that words are encoded independently.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlake import storage
from matchlake.llm.columns import to_valid_utf8
from matchlake.llm.rows import pack_rows, unpack_rows

# Upper bound, in characters, on the lookahead of a pre-tokenizer regex.
_LOOKAHEAD = 8

_WORD_END = re.compile(r"(?<=\S)(?= )")
# Limits on the cache's memory use; uncached words are re-encoded each time.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32


class ChunkCounter(dict):
    """Token counter for single chunks, with a cache of per-word token counts.

    The byte-level regex never matches from a non-whitespace character into a space, and has no
    lookbehind. Splitting there is safe unless a normalizer or an added token spans the split.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return sum(
            map(self.__getitem__, _WORD_END.split(text) if self._by_word else [text])
        )

    def __missing__(self, segment: str) -> int:
        n_tokens = len(
            self.tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0]
        )
        if len(segment) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[segment] = n_tokens
        return n_tokens


@dataclass(frozen=True)
class _Chunk:
    """The encoding of ``text[start:end]``."""

    start: int
    end: int
    encoding: Encoding

    def boundaries(self, low: int, high: int) -> dict[tuple[int, int], int]:
        """Map character span to index for each pre-token's first token within the given offsets."""
        indices = range(len(self.encoding))
        index_by_span = {}
        for index in indices[
            max(1, bisect_left(indices, (low, low), key=self._span)) :
        ]:
            if (span := self._span(index))[1] > high:
                break
            if self.encoding.token_to_word(index) != self.encoding.token_to_word(
                index - 1
            ):
                index_by_span.setdefault(span, index)
        return index_by_span

    def _span(self, token_index: int) -> tuple[int, int]:
        char_start, char_end = self.encoding.token_to_chars(token_index)
        return self.start + char_start, self.start + char_end


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    chunk_size: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Add each text's token count (``n_tokens``) and the number of chunks used (``n_chunks``).

    ``tokenizer_path`` is a ``tokenizers`` JSON file on any file system Spark can read. The count
    equals that of encoding the full text without adding special tokens, truncating or padding,
    regardless of ``chunk_size`` and ``overlap`` (both in characters). Null or empty texts have 0
    tokens, and duplicate rows each get a count. Empty input gives empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    tokenizer_json = storage.read_text(docs.sparkSession, tokenizer_path)
    if tokenizer_json is None:
        raise FileNotFoundError(tokenizer_path)

    @arrow_udf("tokens BIGINT, chunks BIGINT")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counter = ChunkCounter(tokenizer)
        for texts in batches:
            counts = [
                count_tokens_chunked(counter, text.as_py(), chunk_size, overlap)
                for text in texts
            ]
            yield pa.array(
                counts, pa.struct({"tokens": pa.int64(), "chunks": pa.int64()})
            )

    packed = pack_rows(docs, counts=count_tokens_udf(to_valid_utf8(text_col)))
    return unpack_rows(
        packed, n_tokens=col("counts.tokens"), n_chunks=col("counts.chunks")
    )


def count_tokens_chunked(
    counter: ChunkCounter, text: str, chunk_size: int, overlap: int
) -> tuple[int, int]:
    """Return the token count of one text and the number of chunks used."""
    if len(text) <= chunk_size + overlap:
        return counter.count(text), 1
    tokenizer = counter.tokenizer

    def encode(start: int, end: int) -> _Chunk:
        return _Chunk(
            start, end, tokenizer.encode(text[start:end], add_special_tokens=False)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOKAHEAD + max((len(token.content) for token in added_tokens), default=0)
    left, start_index, n_tokens, n_chunks = encode(0, chunk_size + overlap), 0, 0, 1
    split_offset = chunk_size
    while left.end < len(text):
        right = encode(split_offset, left.end + chunk_size)
        left_boundaries, right_boundaries = (
            chunk.boundaries(split_offset + margin, left.end - margin)
            for chunk in (left, right)
        )
        if common_spans := left_boundaries.keys() & right_boundaries.keys():
            boundary = min(common_spans)
            n_tokens = n_tokens + left_boundaries[boundary] - start_index
            n_chunks = n_chunks + 1
            left, start_index, split_offset = (
                right,
                right_boundaries[boundary],
                right.end - overlap,
            )
        else:
            left = encode(left.start, split_offset + 2 * (left.end - split_offset))
    return n_tokens + len(left.encoding) - start_index, n_chunks
