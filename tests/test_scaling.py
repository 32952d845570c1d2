"""Check that skew-safe operators match their standard equivalents and split hot keys."""

import random
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    desc_nulls_last,
    expr,
    lag,
    row_number,
    spark_partition_id,
    struct,
)

from matchlake import storage
from matchlake.frames import create_small_df
from matchlake.scaling import components, scratch, windows
from matchlake.scaling.concurrency import map_jobs
from matchlake.scaling.joins import latest_per_key, lookup_join
from matchlake.scaling.means import rounded_means
from matchlake.session import session_settings
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples


def window_ordered_by_id():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(
    params=[(600, 8), (40, 24)], ids=["long slices", "slices of a row or two"]
)
def skewed(request, spark, at_scale):
    """Yield a DataFrame where about 50% of rows share a hot key and 10% have a null key."""
    num_rows, num_partitions = request.param
    rng = random.Random(num_rows)
    keys = ["hot"] * 5 + [None, "a", "b", "c", "z"]
    values = [1] * 6 + [2, None]
    rows = [
        (rng.choice(keys), n, rng.choice(values))
        for n in rng.sample(range(num_rows), num_rows)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        yield create_small_df(spark, rows, "key STRING, id BIGINT, value INT")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("id")
    actual = windows.running_totals(skewed, keys, ["id"], {"total": col("id")})
    assert_same_rows(actual, skewed.withColumn("total", F.sum("id").over(window)))


def test_run_numbers(skewed):
    same_as_previous = struct("value").eqNullSafe(
        lag(struct("value")).over(window_ordered_by_id())
    )
    expected = skewed.withColumn("run", ~same_as_previous).withColumn(
        "run", count_if("run").over(window_ordered_by_id())
    )
    assert_same_rows(
        windows.run_number(skewed, ["key"], ["id"], ["value"], "run"), expected
    )


def test_dense_rank_with_many_ties(skewed):
    rank = dense_rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    )
    actual = windows.dense_rank(skewed, ["key"], ["value"], "rank")
    assert_same_rows(actual, skewed.withColumn("rank", rank))


def test_lookback_spans_multiple_slices(skewed):
    def build_columns(window):
        return {"recent": F.sum("id").over(window.rowsBetween(-5, -1))}

    actual = windows.with_lookback_columns(skewed, ["key"], ["id"], 5, build_columns)
    assert_same_rows(actual, skewed.withColumns(build_columns(window_ordered_by_id())))


def test_hot_key_is_split_into_balanced_partitions(spark, at_scale):
    df = spark.range(80_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    slice_window = Window.partitionBy("key", "_slice").orderBy("id")
    numbered = windows._slice(df, ["key"], ["id"]).withColumn(
        "n", row_number().over(slice_window)
    )
    partition_sizes = numbered.filter("n > 0").groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 80_000 / 8 * 1.5


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, at_scale):
    df = spark.range(0, 200_000, 1, 8).selectExpr("nullif(id % 3 * id, 1) AS key", "id")
    lookup_df = df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined = lookup_join(df, lookup_df, ["key"]).agg(F.sum(expr("id * count")))
        assert "skew=true" in get_executed_plan(joined)


def test_latest_per_key_keeps_whole_rows_including_nulls(spark):
    versions = [("a", 1, 5), ("a", 2, None), (None, 1, 7), (None, 0, 9)]
    df = create_small_df(spark, versions, "key STRING, version INT, value INT")
    assert to_sorted_tuples(latest_per_key(df, ["key"], ["version"])) == [
        (None, 1, 7),
        ("a", 2, None),
    ]


def test_connected_components_converge_quickly_on_long_chains(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 1)
    nodes = [f"{chain}{n:03}" for chain in "xy" for n in range(200)]
    edges = [(a, b) for a, b in zip(nodes, nodes[1:]) if a[0] == b[0]] + [
        ("solo", "solo")
    ]
    edges_df = create_small_df(spark, edges, "a STRING, b STRING")
    nodes_df = create_small_df(
        spark, [(node,) for node in [*nodes, "solo", "unlinked"]], "node STRING"
    )
    materialized = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialized.append(df) or scratch.materialize(df),
    )
    labels = dict(
        components.with_connected_component(
            nodes_df, "node", edges_df, "label"
        ).collect()
    )
    assert len({(node[0], label) for node, label in labels.items()}) == 4
    assert len(set(labels.values())) == 4
    assert len(materialized) <= 2 * 15


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        scratch.shared_folder(spark)
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        folder = scratch.create_scratch_folder(spark, "test")
        assert scratch.materialize(outer_df, folder).count() == 3
    assert not storage.has_entries(spark, folder) and outer_df.count() == 3


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)


def test_folder_unreadable_by_executors_raises_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    scratch.require_shared_storage(spark, str(tmp_path / "mounted"))
    assert not list((tmp_path / "mounted").iterdir())

    def failing_count(_):
        raise PySparkException("made up: the executor has no such file")

    monkeypatch.setattr(type(spark.range(0)), "count", failing_count)
    with pytest.raises(RuntimeError, match="shared storage"):
        scratch.require_shared_storage(spark, str(tmp_path / "private"))


def test_means_are_exact_for_arbitrary_precision_decimals(spark):
    rng = random.Random(6)

    def generate_digits(max_length):
        return "".join(rng.choices("0459", k=rng.randint(1, max_length)))

    groups = [
        ["0.0049999999999999"],
        ["1000000000000.09", "-1000000000000.00"],
        ["-.005"],
        ["+5."],
    ]
    groups += [
        ["9" * 60 + ".015", "-" + "9" * 60, "0"],
        ["0.01", f"-0.{1:071}"],
        ["9" * 25],
    ]
    for size in (1, 2, 3, 7) * 50:
        groups.append(
            [
                f"{rng.choice('+-')}{generate_digits(11)}.{generate_digits(30)}"
                for _ in range(size)
            ]
        )
    rows = [(key, text, 10**12) for key, texts in enumerate(groups) for text in texts]
    expected = []
    for key, texts in enumerate(groups):
        mean = sum(map(Fraction, texts)) / len(texts)
        hundredths = int(abs(mean) * 100 + Fraction(1, 2))
        expected.append((key, (hundredths if mean > 0 else -hundredths) / 100))
    counts = create_small_df(
        spark, [*rows, (-1, None, 0)], "key INT, digits STRING, uses BIGINT"
    )
    assert expected[:2] == [(0, 0.0), (1, 0.05)]
    means = dict(to_sorted_tuples(rounded_means(counts, ["key"], "mean")))
    assert means == pytest.approx(dict(expected), rel=1e-15)


def test_map_jobs_finishes_remaining_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_jobs(spark, lambda number: finished.append(6 // number), [0, 1, 2, 3])
    assert sorted(finished) == [2, 3, 6]
