"""Substring deduplication: remove passages seen earlier in the corpus, using per-shard FM-indexes.

A *window* is a fixed number of consecutive words. Each shard builds an FM-index of its text, and
documents are streamed through it: backward search gives their matching statistics against earlier
text, and matches at least one window long are reported.

Streaming every document through every shard would be quadratic, so text is partitioned by content.
A window's *anchor* is its minimizer (the n-gram with the smallest hash), and consecutive windows
with the same anchor form a *passage*. Identical windows have identical anchors, so they are
co-located in one shard, and passages with a unique anchor need not be shuffled. Hashes are used
only for routing; matching compares the actual words.

A hot anchor is salted across several shard-sized *salt buckets*, counted by the ``lanes`` column.
Each bucket reports its duplicates and forwards the first occurrence of each window to another
round of shards, partitioned by the full window text. Buckets are merged as in a tree reduction, so
shard size does not grow with the number of copies of a passage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from matchlake.llm import arrays
from matchlake.llm.columns import bind, or_empty, words
from matchlake.llm.fm_index import FMIndex
from matchlake.llm.rows import (
    document_key,
    pack_rows,
    checkpoint_to_scratch,
    unpack_rows,
)
from matchlake.scaling.scratch import materialize, create_scratch_folder, scratch_scope

_WHITE_SPACE = b" \t\n\v\f\r"


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    window: int = 20,
    shard_passages: int = 5000,
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``spans``, ``n_removed`` and ``kept_text``.

    Text is split on ASCII whitespace. A word is removed if it is in a window that also occurs
    earlier, either in a document with a smaller id or in the same document. Windows are matched
    against the original input. ``spans`` holds the removed word ranges, zero-based and
    end-exclusive. The remaining words are joined with single spaces.

    Null text has no words, and text shorter than a window keeps all its words. Rows with the same
    id and text count as one document and each get its result; other rows that share an id are
    ordered by text hash. ``shard_passages`` bounds the index size and does not affect the result.
    Empty input gives empty output. Input columns are preserved unless an output column has the same
    name.
    """
    if window < 1 or shard_passages < 2:
        raise ValueError(
            "A window has at least one word, and a shard at least two passages."
        )
    packed = pack_rows(docs, document=document_key(id_column, text))
    content = col("row")[text]
    texts = packed.select("document", or_empty(content).alias("text"))
    repeated_spans = _find_repeated_spans(texts, window, shard_passages)
    packed = packed.join(repeated_spans, "document", "left").select(
        "row", words(content).alias("words"), coalesce("spans", array()).alias("spans")
    )
    return unpack_rows(
        packed,
        n_words=size("words").cast("bigint"),
        spans=col("spans"),
        n_removed=expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        kept_text=array_join(_words_outside_spans(col("words"), col("spans")), " "),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return the repeated ``spans`` per ``document``, omitting documents with none."""
    scratch_dir = create_scratch_folder(texts.sparkSession, "repeats")
    with scratch_scope():
        passages = _extract_passages(
            texts, _route_passages(texts, window, shard_passages)
        )
        results = checkpoint_to_scratch(
            _search_shards(passages, window, shard_passages)
        )
        intervals = results.filter("text IS NULL")
        while not (forwarded := results.filter("text IS NOT NULL")).isEmpty():
            passages = _reroute_windows(forwarded, shard_passages)
            results = checkpoint_to_scratch(
                _search_shards(passages, window, shard_passages)
            )
            intervals = intervals.union(results.filter("text IS NULL"))
        return checkpoint_to_scratch(_merge_intervals(intervals), scratch_dir)


def _reroute_windows(forwarded: DataFrame, shard_passages: int) -> DataFrame:
    """Route windows for the next round. Each salt bucket forwards at most one copy of a window."""
    merged = forwarded.withColumn("lanes", _lane_count(col("lanes"), shard_passages))
    return merged.select(
        _routing_key("text", col("lanes")), "lanes", "document", "start", "text"
    )


def _lane_count(num_copies: Column, shard_passages: int) -> Column:
    return ceil(num_copies / shard_passages).cast("int")


def _routing_key(content: str, num_salts: Column) -> Column:
    """Build a salted partition key. Hashing in ``num_salts`` redistributes rows in each round."""
    return xxhash64(
        content, pmod(xxhash64(num_salts, "document", "start"), num_salts)
    ).alias("route")


def _route_passages(texts: DataFrame, window: int, shard_passages: int) -> DataFrame:
    """Return each document's ``cuts``: the bounds and routes of candidate duplicate passages."""

    def find_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_at_anchors(batch[chunk], window)
                for chunk in arrays.batch_slices(batch["text"])
            )

    scratch_dir = create_scratch_folder(texts.sparkSession, "routes")
    with scratch_scope():
        anchored = materialize(
            texts.mapInArrow(find_anchors, _span_schema(texts, "anchor BIGINT"))
        )
        shared_anchors = checkpoint_to_scratch(
            anchored.groupBy("anchor").count().filter("count > 1")
        )
        num_salts = _lane_count(col("count"), shard_passages)
        span = struct(
            _routing_key("anchor", num_salts), num_salts.alias("lanes"), "start", "end"
        )
        by_doc = anchored.join(shared_anchors, "anchor").groupBy("document")
        return checkpoint_to_scratch(
            by_doc.agg(collect_set(span).alias("cuts")), scratch_dir
        )


def _extract_passages(texts: DataFrame, routes: DataFrame) -> DataFrame:
    def extract(all_words: Column) -> Column:
        def build_passage(span: Column) -> Column:
            span_words = F.slice(
                all_words, span["start"] + 1, span["end"] - span["start"]
            )
            return span.withField("text", array_join(span_words, " ")).dropFields("end")

        return transform("cuts", build_passage)

    return texts.join(routes, "document").select(
        "document", inline(bind(words("text"), extract))
    )


def _search_shards(passages: DataFrame, window: int, shard_passages: int) -> DataFrame:
    """Return repeated intervals (null ``text``) and the windows forwarded from salt buckets."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_key(batches, "route", shard_passages):
            yield from _search_shard(_sort_and_dedup_passages(shard), window)

    ordered = passages.repartition("route").sortWithinPartitions("route")
    return ordered.mapInArrow(
        search_partition, _span_schema(passages, "text STRING, lanes INT")
    )


def _span_schema(df: DataFrame, extra_fields: str) -> str:
    return f"document {dict(df.dtypes)['document']}, start INT, end INT, {extra_fields}"


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals within each document.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    bounds = intervals.groupBy("document").agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(end)) AS ends"),
    )
    merged = bounds.selectExpr(
        "document",
        "filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1)) AS start",
        "filter(ends, (stop, n) -> coalesce(get(starts, n + 1) > stop, true)) AS end",
    )
    return merged.select("document", arrays_zip("start", "end").alias("spans"))


def _words_outside_spans(all_words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(all_words))
    gaps = zip_with(
        starts, ends, lambda start, end: F.slice(all_words, start + 1, end - start)
    )
    return flatten(gaps)


def _split_at_anchors(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split documents into passages. Longer anchors mean fewer chance matches but more splits."""
    ngram_size = (window + 2) // 3
    word_hashes, offsets = arrays.word_hashes(docs["text"], _WHITE_SPACE)
    ngram_hashes = arrays.ngram_hashes(word_hashes, ngram_size).view(np.int64)
    doc_idx, window_starts = arrays.ngram_starts(offsets, window)
    anchors = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[window_starts]
    splits = np.flatnonzero(np.diff(anchors, prepend=-1))
    start = window_starts[splits] - offsets[doc_idx[splits]]
    end = start + np.diff(splits, append=len(anchors)) + window - 1
    return _build_interval_batch(docs, doc_idx[splits], start, end).append_column(
        "anchor", ngram_hashes[anchors[splits]]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each ``width``-hash window by upper 32 bits, leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _sort_and_dedup_passages(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Sort passages by document and start offset, dropping copies from duplicate input rows."""
    keys = pa.table(
        [*shard["document"].flatten(), shard["start"]], ["id", "version", "start"]
    )
    indexed = keys.append_column("row", [np.arange(len(shard))])
    distinct = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    ordered = distinct.sort_by([(name, "ascending") for name in keys.column_names])
    return shard.take(ordered["row_min"].to_numpy())


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    tokens = pc.split_pattern(shard["text"].cast(pa.large_binary()), " ")
    offsets = tokens.offsets.to_numpy()
    token_ids = tokens.values.dictionary_encode().indices.to_numpy() + 1
    index = _build_fm_index(shard["text"], token_ids, offsets)

    # A fully duplicated passage needs only one search. The rest need one search per window.
    passage_idx, window_starts = arrays.ngram_starts(offsets, window)
    begin = offsets[passage_idx]
    end = window_starts + window
    suffix_match_len = index.matching_statistics(
        token_ids, offsets[:-1], offsets[1:], np.arange(len(shard))
    )
    needs_search = (suffix_match_len < np.diff(offsets))[passage_idx]
    match_len = end - begin
    queries = begin[needs_search], end[needs_search], passage_idx[needs_search]
    match_len[needs_search] = index.matching_statistics(token_ids, *queries)

    span_end = shard["start"].to_numpy()[passage_idx] + end - begin
    is_extended = np.diff(end - match_len, append=-1) == 0
    dup_idx = np.flatnonzero((match_len >= window) & ~is_extended)
    duplicates = _build_interval_batch(
        shard, passage_idx[dup_idx], (span_end - match_len)[dup_idx], span_end[dup_idx]
    )
    duplicates = duplicates.append_column("text", pa.nulls(len(dup_idx), pa.string()))
    yield duplicates.append_column("lanes", pa.nulls(len(dup_idx), pa.int32()))

    num_salts = shard["lanes"].to_numpy()[passage_idx]
    new_idx = np.flatnonzero((match_len < window) & (num_salts > 1))
    new_words = tokens.values.take(
        (window_starts[new_idx, None] + np.arange(window)).ravel()
    ).cast(pa.binary())
    new_texts = pc.binary_join(
        arrays.lists(np.arange(len(new_idx) + 1) * window, new_words), b" "
    )
    forwarded = _build_interval_batch(
        shard, passage_idx[new_idx], span_end[new_idx] - window, span_end[new_idx]
    )
    forwarded = forwarded.append_column("text", new_texts.view(pa.string()))
    yield forwarded.append_column("lanes", num_salts[new_idx])


def _build_fm_index(
    texts: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> FMIndex:
    """Index the first occurrence of each passage, using its row in the shard as its origin."""
    first_idx = np.unique(
        texts.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    lengths = np.diff(offsets)[first_idx]
    content = np.insert(
        token_ids[arrays.ranges(offsets[first_idx], lengths)], np.cumsum(lengths), 0
    )
    return FMIndex(content, np.repeat(first_idx, lengths + 1))


def _build_interval_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    columns = [
        batch["document"].take(row_idx),
        start.astype(np.int32),
        end.astype(np.int32),
    ]
    return pa.record_batch(columns, ["document", "start", "end"])
