"""Detect benchmark items in a corpus, even when their sentences are reordered or separated.

A *seed* is a word n-gram of the minimum match length. Documents and items are joined on their
seeds, and each pair that shares enough of them is aligned with greedy string tiling. A document is
contaminated if the resulting tiles (matching spans) cover enough of an item.

The corpus is read once and never shuffled. A bounded-size bitmap (Bloom filter) of the benchmark's
seeds prunes each document to the words that can be part of a tile. Seeds shared by many items, such
as those from a question template, are excluded from the join whenever they cannot reach the
coverage threshold on their own; they still count during tiling.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.llm import arrays
from matchlake.llm.columns import to_valid_utf8
from matchlake.llm.rows import document_key, exclude_documents
from matchlake.llm.tiling import greedy_tiles
from matchlake.scaling.filters import filter_without_pushdown
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import shuffle_partitions

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_TEMPLATE_ITEMS = 16
_BITS_PER_SEED = 256
_MAX_BITMAP_BITS = 1 << 29
_TILES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "item_start": pa.int32(), "length": pa.int32()})
)


class Benchmark:
    """Benchmark items indexed for contamination detection.

    Words are runs of letters and digits, lowercased and compared by 64-bit hash. An item has leaked
    if tiles of at least ``min_match`` words cover ``min_coverage`` of its words. Items with the
    same words are deduplicated, keeping the smallest id. Items that are null or shorter than
    ``min_match`` words never match.

    Documents that are null, empty or shorter than ``min_match`` words are clean, and long ones are
    never truncated. Rows with null or duplicate ids are each evaluated on their own text. An empty
    benchmark flags nothing, and an empty corpus returns no rows. Other columns are ignored,
    regardless of their names.
    """

    def __init__(
        self,
        items: DataFrame,
        id_column: str = "item_id",
        text: str = "text",
        min_match: int = 4,
        min_coverage: float = 0.5,
    ) -> None:
        if min_match < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "A tile has at least one word, and coverage lies above 0 and up to 1."
            )
        self._min_match = min_match
        texts = items.select(
            col(id_column).alias("item_id"), to_valid_utf8(text).alias("text")
        )
        hashed_items = _with_seeds(texts, min_match).filter("size(seeds) > 0")
        unique_items = hashed_items.groupBy("words", "seeds").agg(
            F.min("item_id").alias("item_id")
        )
        min_covered_words = ceil(F.round(size("words") * min_coverage, 9))
        self._items = materialize(
            unique_items.withColumns(
                {"item": xxhash64("words"), "needed": min_covered_words}
            )
        )
        self._bitmap = _build_seed_bitmap(self._items)

    def leaks(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each (document id, leaked ``item_id``) pair with ``coverage`` and ``tiles``."""
        leaks = self._leaks(self._scan(docs, id_column, text))
        return leaks.select(
            col("document.id").alias(id_column), "item_id", "coverage", "tiles"
        )

    def mark(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return a ``contaminated`` flag and the leaked item count, ``n_items``, for every row.

        ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken
        by smallest id.
        """
        scanned = self._scan(docs, id_column, text)
        top_match = F.min(
            struct(-col("coverage"), isnull("item_id"), "item_id", "coverage")
        )
        leaks_by_doc = self._leaks(scanned).groupBy("document")
        leaks_by_doc = leaks_by_doc.agg(
            count("*").alias("n_items"), top_match.alias("worst")
        )
        return scanned.join(materialize(leaks_by_doc), "document", "left").select(
            col("document.id").alias(id_column),
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "worst.item_id",
            zeroifnull("worst.coverage").alias("coverage"),
        )

    def drop_contaminated(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Drop rows that contain a leaked item and return the rest unchanged."""
        leaks = self._leaks(self._scan(docs, id_column, text))
        return exclude_documents(docs, document_key(id_column, text), leaks)

    def _scan(self, docs: DataFrame, id_column: str, text: str) -> DataFrame:
        doc_key = document_key(id_column, text)
        texts = docs.select(
            doc_key.alias("document"), to_valid_utf8(text).alias("text")
        )
        return materialize(_with_seeds(texts, self._min_match, self._bitmap))

    def _leaks(self, scanned: DataFrame) -> DataFrame:
        docs_with_seeds = scanned.filter("size(seeds) > 0")
        doc_seeds = docs_with_seeds.select("document", explode("seeds").alias("seed"))
        hits = (
            doc_seeds.join(self._probes(), "seed")
            .groupBy("document", "item", "missing")
            .count()
        )
        candidates = hits.filter(col("count") * self._min_match >= col("missing"))

        items = self._items.select(
            "item", "item_id", "needed", col("words").alias("item_words")
        )
        doc_words = docs_with_seeds.select("document", "places", "words").distinct()
        pairs = candidates.join(doc_words, "document").join(items, "item")
        # Pairs are small but expensive to tile, so stop Spark from coalescing partitions by size.
        repartitioned = pairs.repartition(shuffle_partitions(pairs), "document", "item")
        tiled = repartitioned.withColumn("tiles", _match_tiles(self._min_match))
        covered_words = expr(
            "aggregate(tiles, 0, (total, tile) -> total + tile.length)"
        )
        leaks = filter_without_pushdown(tiled, covered_words >= col("needed"))
        return leaks.withColumn("coverage", covered_words / size("item_words"))

    def _probes(self) -> DataFrame:
        """Return the seeds to use as join keys for each item.

        ``missing`` is the number of words left to cover, assuming all excluded seeds match.
        """
        seeds = self._items.select(
            "item", "needed", posexplode("seeds").alias("place", "seed")
        )
        is_template = count_distinct("item") > _TEMPLATE_ITEMS
        seeds = lookup_join(
            seeds, seeds.groupBy("seed").agg(is_template.alias("template")), ["seed"]
        )
        span = when(
            col("template"), sequence("place", col("place") + self._min_match - 1)
        )
        num_template_words = size(array_distinct(flatten(collect_list(span))))
        items = seeds.groupBy("item", "needed").agg(
            (col("needed") - num_template_words).alias("own_needed"),
            expr("collect_set(IF(template, NULL, seed)) AS own_seeds"),
            collect_set("seed").alias("seeds"),
        )
        return materialize(
            items.selectExpr(
                "item",
                "IF(own_needed > 0, own_needed, needed) AS missing",
                "explode(IF(own_needed > 0, own_seeds, seeds)) AS seed",
            )
        )


def _with_seeds(
    texts: DataFrame, min_match: int, bitmap: np.ndarray | None = None
) -> DataFrame:
    """Map each text to the ``seeds`` that pass the bitmap, with their ``words`` and ``places``."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.batch_slices(batch["text"]):
                seed_columns = _extract_seeds(batch["text"][chunk], min_match, bitmap)
                yield pa.record_batch({key: batch[key][chunk], **seed_columns})

    key, dtype = texts.dtypes[0]
    return texts.mapInArrow(
        process_batches,
        f"{key} {dtype}, seeds ARRAY<BIGINT>, words ARRAY<BIGINT>, places ARRAY<INT>",
    )


def _extract_seeds(
    texts: pa.Array, min_match: int, bitmap: np.ndarray | None
) -> dict[str, pa.Array]:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    words, offsets = arrays.word_hashes(normalized, _SEPARATORS)
    seeds = arrays.ngram_hashes(words, min_match).view(np.int64)
    starts = arrays.ngram_starts(offsets, min_match)[1]
    if bitmap is not None:
        for shift in (0, 32):
            bit_indices = seeds[starts] >> shift & (64 * len(bitmap) - 1)
            starts = starts[bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]
    word_indices = np.unique(starts[:, None] + np.arange(min_match))
    word_offsets = np.searchsorted(word_indices, offsets)
    positions = word_indices - np.repeat(offsets[:-1], np.diff(word_offsets))
    return {
        "seeds": arrays.lists(np.searchsorted(starts, offsets), seeds[starts]),
        "words": arrays.lists(word_offsets, words[word_indices].view(np.int64)),
        "places": arrays.lists(word_offsets, positions.astype(np.int32)),
    }


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 64 MB, setting two bits per seed.

    False positives only let more seeds reach the join; they do not affect the result.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    num_bits = min(
        64 << (seeds.count() * _BITS_PER_SEED // 64).bit_length(), _MAX_BITMAP_BITS
    )
    bits = seeds.selectExpr("explode(array(seed, shiftright(seed, 32))) AS half")
    bits = bits.select(col("half").bitwiseAND(num_bits - 1).alias("bit"))
    block_mask = expr("bit_or(shiftleft(1L, int(bit % 64)))")
    blocks = bits.groupBy(shiftright("bit", 6)).agg(block_mask)
    block_indices, block_values = blocks.toArrow().columns
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[block_indices.to_numpy()] = block_values.to_numpy()
    return bitmap


def _match_tiles(min_match: int) -> Column:
    def tile_pair(
        words: np.ndarray, positions: np.ndarray, item: np.ndarray
    ) -> list[tuple[int, ...]]:
        # Insert a zero sentinel where words were pruned so that no tile spans the gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, 0)
        tiles = greedy_tiles(text.view(np.uint64), item.view(np.uint64), min_match)
        return sorted(
            (positions[start], item_start, length)
            for start, item_start, length in tiles
        )

    @arrow_udf("ARRAY<STRUCT<start: INT, item_start: INT, length: INT>>")
    def tiles_udf(words: pa.Array, positions: pa.Array, items: pa.Array) -> pa.Array:
        pairs = zip(words, positions, items, strict=True)
        tiles = [
            tile_pair(*(field.values.to_numpy() for field in pair)) for pair in pairs
        ]
        return pa.array(tiles, _TILES_TYPE)

    return tiles_udf("words", "places", "item_words")
