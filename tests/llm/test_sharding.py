from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from matchlake.frames import create_small_df
from matchlake.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm import corpus
from tests.support import assert_same_rows, to_sorted_tuples


def make_doc_ids(spark, count):
    return spark.range(count).toDF("doc_id")


def reference_shard_assignment(count, shards, virtual_nodes):
    nodes = build_hash_ring(shards, virtual_nodes)
    pending = []
    loads = Counter()
    assignments = []
    step = 0
    for key in range(count):
        digest = xxhash.xxh64_digest(key.to_bytes(8, "little"), 42)
        key_hash = int.from_bytes(digest, "big", signed=True)
        node_index = bisect_right(nodes, key_hash, key=lambda node: node.point) % len(
            nodes
        )
        pending.append(
            (
                nodes[node_index].replica,
                nodes[node_index].shard,
                key_hash,
                node_index,
                key,
            )
        )
    while pending:
        candidates, pending = sorted(pending), []
        for entry in candidates:
            shard = nodes[(entry[3] + step) % len(nodes)].shard
            if loads[shard] < count // shards + (shard < count % shards):
                assignments.append((entry[4], shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append(entry)
        step += 1
    return assignments


def slots_by_shard(assigned):
    slots = defaultdict(list)
    for shard, slot in to_sorted_tuples(assigned.select("shard", "slot")):
        slots[shard].append(slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return slots


@pytest.mark.parametrize(
    ("count", "shards", "nodes"), [(2003, 40, 128), (500, 7, 1), (3, 40, 4)]
)
def test_assign_shards_matches_sequential_hash_ring_reference(
    spark, count, shards, nodes
):
    assigned = assign_shards(make_doc_ids(spark, count), shards, virtual_nodes=nodes)
    assert corpus.assert_jvm_only_plan(assigned).count("Exchange") == 1
    assert_same_rows(assigned, reference_shard_assignment(count, shards, nodes))


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(count, shards):
        return dict(
            to_sorted_tuples(
                assign_shards(make_doc_ids(spark, count), shards).drop("slot")
            )
        )

    before = get_assignments(40_000, 40)
    for after in (get_assignments(40_000, 41), get_assignments(41_000, 40)):
        assert (
            sum(after[key] != shard for key, shard in before.items()) < 2 * 40_000 / 41
        )


def test_slack_bounds_max_shard_load(spark):
    slots = slots_by_shard(
        assign_shards(make_doc_ids(spark, 1000), 10, virtual_nodes=2, slack=0.2)
    )
    assert max(map(len, slots.values())) == 120


def test_skewed_and_null_keys_are_balanced_deterministically(spark, at_scale):
    rows = (
        [(1, f"text {n % 50}") for n in range(100)]
        + [(None, None)] * 60
        + [(2, "x" * 10**6)]
    )
    docs = corpus.with_clashing_columns(
        create_small_df(spark, rows, corpus.DOCS_SCHEMA)
    )
    first, second = (
        assign_shards(docs.repartition(partitions), 8) for partitions in (2, 5)
    )
    assert sorted(map(len, slots_by_shard(first).values())) == [20] * 7 + [21]
    assert_same_rows(
        *(run.select("doc_id", "text", "shard", "slot") for run in (first, second))
    )
    corpus.assert_clashing_columns_kept(first)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    docs = make_doc_ids(spark, 100).selectExpr(
        "doc_id", "'stale' AS Shard", "'own' AS part"
    )
    assigned = assign_shards(docs, 3)
    assert assigned.columns == ["doc_id", "part", "shard", "slot"]
    write_shards(assigned, str(tmp_path / "out"), rows_per_file=20)
    files = sorted(tmp_path.glob("out/shard=0/*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(20)), list(range(20, 34))]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(assigned.columns), assigned
    )
