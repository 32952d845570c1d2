"""Corpus operators applied with production settings to the tables in a data directory.

Each query takes ``(spark, data_dir)``. The directory holds ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as
``NAME.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from matchlake.frames import union_all
from matchlake.llm import (
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
)
from matchlake.llm.columns import or_empty, word_count
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import spread
from matchlake.sources.inputs import input_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)
WINDOW_WORDS = 20
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id", "benchmark": "item_id"}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table, partitioned across all cores even if it is a single small file."""
    return spread(
        spark.read.parquet(input_path(data_dir, table_name)), _ID_COLUMNS[table_name]
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> decontamination.Benchmark:
    """Read the benchmark items from the data directory."""
    return decontamination.Benchmark(
        spark.read.parquet(input_path(data_dir, "benchmark"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document with the same whitespace-normalized text."""
    return exact_dedup.mark_duplicates(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate component."""
    marked = simhash.mark_near_duplicates(
        read_corpus(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return marked.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot.

    Shards are balanced by row count. Their capacities depend on the whole corpus, so no assignment
    is guaranteed after adding a shard to the ring, and ``grown_shard`` is null.
    """
    text_bytes = or_empty("text").cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assigned = sharding.assign_shards(records, SHARDS)
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.cyclic_weights(SOURCE_WEIGHTS)
    plan = mixing.plan_mix(doc_sizes, weights, col("size"), max_epochs=MAX_EPOCHS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat earlier text, and hash the remaining text."""
    cleaned = substring_dedup.remove_repeats(
        _read_texts(spark, data_dir), window=WINDOW_WORDS
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model fitted on the document labels.

    Each row has either a ``doc_id`` or a ``page_id``. Documents have no markup and use their source
    as the host.
    """
    docs = read_corpus(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages")
    page_features = language_id.extract_page_features()
    inputs = union_all(
        [
            docs.select("doc_id", "text", col("source").alias("host")),
            pages.withColumns(page_features).select("page_id", *page_features),
        ]
    )
    model = language_id.fit_language_model(docs)
    return language_id.identify_languages(
        inputs, model, keep=["doc_id", "page_id"], host="host", declared="declared"
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of its base phrase matches.

    The base phrases cover the three most common licenses. Their labels are listed even when a more
    specific detection suppresses them.
    """
    scanned = licenses.scan_licenses(_read_texts(spark, data_dir))
    base_matches = F.filter(
        "detections", lambda x: x["signature"].isin(*BASE_LICENSE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    base_uri = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    counts = token_counts.count_tokens(
        _read_texts(spark, data_dir), f"{base_uri}/{TOKENIZER_FILE}"
    )
    return counts.select(
        "doc_id",
        octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_chunks",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the item that overlaps most."""
    return read_benchmark(spark, data_dir).mark(read_corpus(spark, data_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
