"""Connected components by randomized contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration rehashes the nodes and merges every node into the lowest-hash node it can reach. This
removes a constant fraction of the nodes regardless of graph topology, so even a long chain
converges in a logarithmic number of iterations, and the edge count never grows.

Each task first runs union-find on its local edges, like a map-side combiner. Nodes can then merge
beyond their direct neighbours, and co-located edges, such as one league's, are never shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, expr

from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges per local union-find pass, which bounds task memory.
LINKS_PER_CHUNK = 500_000


def with_connected_component(
    df: DataFrame, node: str, edges_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the connected component label of each row's ``node`` value.

    ``edges_df`` holds undirected edges in columns ``a`` and ``b``. The label is an arbitrary node
    of the component; an isolated node is its own label.
    """
    mappings = _contract_graph(edges_df)
    # Later iterations have fewer nodes, so composing the mappings in reverse keeps the joins small.
    composed_df = mappings.pop()
    while mappings:
        composed_df = _apply_merges(mappings.pop(), "root", composed_df)
    return _apply_merges(df.withColumn(name, col(node)), name, composed_df)


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` and ``b`` pairwise; ``roots`` maps each node to the smallest in its component."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _contract_graph(edges_df: DataFrame) -> list[DataFrame]:
    """Contract until no edges remain and return each iteration's ``node`` to ``root`` mapping."""
    mappings = []
    node_type = dict(edges_df.dtypes)["a"]
    for iteration in count():
        hashed_df = edges_df.filter("a != b").selectExpr(
            "a",
            "b",
            f"xxhash64({iteration}, a) AS a_order",
            f"xxhash64({iteration}, b) AS b_order",
        )
        star_edges_df = materialize(
            hashed_df.mapInArrow(
                _local_star_edges, f"node {node_type}, root {node_type}"
            )
        )
        roots_df = star_edges_df.groupBy("node").agg(
            expr(f"min_by(root, xxhash64({iteration}, root)) AS root"),
            expr("min(root) != max(root) AS joins_stars"),
        )
        observation = Observation()
        observed_df = roots_df.observe(
            observation, count_if("joins_stars").alias("links")
        )
        mappings.append(materialize(observed_df).drop("joins_stars"))
        if not observation.get["links"]:
            return mappings
        edges_df = _apply_merges(
            _apply_merges(star_edges_df.toDF("a", "b"), "a", mappings[-1]),
            "b",
            mappings[-1],
        ).distinct()


def _apply_merges(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged."""
    lookup_df = mapping_df.select(
        col("node").alias(node_col), col("root").alias("_target")
    )
    joined_df = lookup_join(df, lookup_df, [node_col])
    return joined_df.withColumn(node_col, coalesce("_target", node_col)).drop("_target")


def _local_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its component within each chunk of edges."""
    for edges in _chunk_batches(batches):
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate([edges["a_order"], edges["b_order"]])
        hash_order = np.argsort(hashes)
        roots = union_components(
            np.arange(len(hash_order)),
            *np.split(np.argsort(hash_order)[node_indices], 2),
        )
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
