from collections import Counter

import pytest

import corpus_pipeline
from matchlake.frames import create_small_df
from matchlake.llm import queries
from matchlake.scaling.scratch import materialize
from tests.llm import corpus

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def run_pipeline_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert result.drop("shard", "slot").dtypes == docs.dtypes
        docs = result
        yield name, docs


def test_each_stage_outputs_expected_documents(spark, sample_dir):
    uncontaminated = queries.benchmark_contamination(spark, sample_dir).filter(
        "NOT contaminated"
    )
    clean = (
        queries.read_corpus(spark, sample_dir)
        .join(uncontaminated, "doc_id")
        .filter("n_chars > 2000")
    )
    one_per_language = sorted(clean.groupBy("lang").agg({"text": "max"}).collect())
    first, second, third = (text for _, text in one_per_language[:3])
    item = (
        queries.read_corpus(spark, sample_dir, "benchmark")
        .orderBy("item_id")
        .first()
        .text
    )
    rows = [
        *[(1, first, None, None, None)] * 2,
        (2, first.replace(" ", "\n"), "en", "a", 1),
        (None, " ".join([second] * 50), "en", "a", 1),
        (3, f"{third} {item}", "en", "b", 1),
        (4, None, "en", "a", None),
        (5, "", None, "a", 0),
    ]
    docs = corpus.with_clashing_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    results = dict(run_pipeline_stages(spark, docs, sample_dir))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }
    assert id_counts == {
        "language_id": {1: 2, 2: 1, None: 1, 3: 1},
        "simhash_near_dedup": {1: 1, None: 1, 3: 1},
        "benchmark_decontamination": {1: 1, None: 1},
        "source_mixing": {1: 3, None: 1},
        "sharding": {1: 3, None: 1},
    }
    corpus.assert_clashing_columns_kept(results["sharding"])


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, result in run_pipeline_stages(
        spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
    ):
        assert result.isEmpty()


def test_run_removes_near_duplicates_and_contamination_and_fills_all_shards(
    spark, sample_dir
):
    result = corpus_pipeline.run(spark, sample_dir)
    output_ids = result.select("doc_id").distinct()
    components = output_ids.join(queries.near_duplicates(spark, sample_dir), "doc_id")
    assert (
        components.select("component_id").distinct().count() == output_ids.count() > 100
    )
    contaminated = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert output_ids.join(contaminated, "doc_id").isEmpty()
    assert result.select("shard", "slot").distinct().count() == result.count()
    assert result.select("shard").distinct().count() == queries.SHARDS
