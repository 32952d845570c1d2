"""Tests for the corpus queries against sample and empty tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries, sql
from tests.support import assert_same_rows

TABLES = ("documents", "pages", "benchmark")

EXPECTED_SCHEMAS = {
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "source:string",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.languages: "doc_id:bigint,page_id:bigint,language:string,confidence:double,"
    "text_language:string,accepted:boolean",
    queries.license_statements: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.document_tokens: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean,"
    "n_chunks:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint,"
    "item_id:bigint,coverage:double",
}


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.url_verdicts, queries.repeated_passages]
)
def test_queries_match_duckdb_reference_sql(spark, data_root, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                str(data_root / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(getattr(sql, query.__name__.upper())).to_arrow_table()
    assert_same_rows(query(spark, str(data_root / "sf0.01")), expected)


def test_sample_shards_are_balanced_with_correct_checksums(spark, data_root):
    shards = queries.document_shards(spark, str(data_root / "sf0.001")).collect()
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    encoded = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert_same_rows([row[:3] for row in shards], expected)
    loads = Counter(row.shard for row in shards)
    assert (
        sorted(loads) == list(range(40))
        and max(loads.values()) - min(loads.values()) <= 1
    )
