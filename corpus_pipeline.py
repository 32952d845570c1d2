"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. It
preserves all input columns, including extra columns of any name, and returns an empty DataFrame
for empty input. Texts are evaluated in full regardless of length. ``sf_dir`` is the data directory
used by ``matchlake.llm.queries``.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import language_id, mixing, queries, sharding, simhash
from matchlake.llm.rows import checkpoint_to_scratch
from matchlake.scaling.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a language of the labelled corpus in ``sf_dir``.

    Null texts and texts without letters are dropped. A document's own label is ignored, so it may
    be null, and null sources are treated as one source. Duplicate rows are all kept or all dropped.
    """
    model = language_id.fit_language_model(queries.read_corpus(spark, sf_dir))
    return language_id.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id.

    Exact duplicates of that row are also dropped. Null ids sort last, and null and empty texts are
    treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Null and empty texts are kept. Rows with a null or duplicate id are each checked by their text.
    """
    return queries.read_benchmark(spark, sf_dir).drop_contaminated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, measured in words.

    Upsampled copies keep their ``doc_id``, and one document per source may be truncated to fit the
    word budget. Null is treated as a separate source, documents without words are dropped, and
    duplicate rows count separately.
    """
    weights = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return mixing.mix_corpus(
        docs, weights, length=length_col, max_epochs=queries.MAX_EPOCHS
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair, even if its id is null or duplicated."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = checkpoint_to_scratch(stage(spark, docs, sf_dir), checkpoint_dir)
    return docs
