"""Sharding on a consistent-hash ring with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018). Each
shard owns many virtual nodes on a hash ring. A row is assigned to the next node clockwise whose
shard is not full. No shard exceeds its capacity, and changing the input or the number of shards
reassigns few rows.

All rows in the *arc* preceding a node probe the same nodes, so overflow depends only on the row
count of each arc. It is computed once from those counts, one per virtual node. Each row then needs
only its rank within its arc, which takes one shuffle, no join, and no Python on the executors.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, xxhash64

from matchlake.llm.columns import collection_literal, bisect_right
from matchlake.llm.rows import pack_rows, row_hash, unpack_rows
from matchlake.scaling import windows
from matchlake.scaling.hot_groups import max_group_rows

MAX_RING_NODES = 1 << 20


class VirtualNode(NamedTuple):
    """A virtual node: the ``replica``-th point of a shard on the ring."""

    point: int
    replica: int
    shard: int


class _ShardSegment(NamedTuple):
    """A range of rows that is contiguous both on the ring and within a shard."""

    first_rank: int
    shard: int
    first_slot: int


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Positions are independent of ``num_shards``."""
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
    ):
        raise ValueError(
            f"The ring takes from 1 to {MAX_RING_NODES} virtual nodes in all."
        )
    return sorted(
        VirtualNode(_ring_position(shard, replica), replica, shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Total capacity is ``1 + slack`` times the row count. With no slack, shard sizes differ by at
    most one row; more slack reduces overflow. Shards accept rows in order of fewest probes, then
    lowest replica number of the row's arc.

    Null keys are hashed like any other value. Rows with duplicate keys each get a slot, ordered
    deterministically by content. Text is otherwise ignored, so it may be null, empty or of any
    length. Empty input gives empty output. Input columns are preserved unless an output column has
    the same name.
    """
    if slack < 0:
        raise ValueError("The slack cannot be negative.")
    nodes = build_hash_ring(num_shards, virtual_nodes)
    successor = bisect_right(
        _bigint_array([node.point for node in nodes]), col("point"), len(nodes)
    )
    with_arc = pack_rows(df, point=xxhash64(*key)).withColumn(
        "arc", successor % len(nodes)
    )

    counts_by_arc = dict(with_arc.groupBy("arc").count().collect())
    arc_sizes = [counts_by_arc.get(arc, 0) for arc in range(len(nodes))]
    arc_offsets = list(accumulate(arc_sizes, initial=0))
    segments = _allocate_segments(
        nodes, arc_offsets, _shard_capacities(sum(arc_sizes), num_shards, slack)
    )

    rank = _bigint_array(arc_offsets)[col("arc")] + col("place") - 1
    starts = _bigint_array([seg.first_rank for seg in segments])
    ranked = _with_rank_in_arc(with_arc, max(arc_sizes)).withColumn("rank", rank)
    ranked = ranked.withColumn(
        "parcel", bisect_right(starts, col("rank"), len(segments)) - 1
    )
    shard = _bigint_array([seg.shard for seg in segments])[col("parcel")]
    slot_offset = _bigint_array([seg.first_slot - seg.first_rank for seg in segments])[
        col("parcel")
    ]
    return unpack_rows(ranked, shard=shard.cast("int"), slot=col("rank") + slot_offset)


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows to a new directory, one file per ``shard=S/part=P``, sorted by slot."""
    part_col = "part"
    while part_col in map(str.lower, df.columns):
        part_col += "_"
    parts = df.withColumn(part_col, expr(f"slot DIV {rows_per_file:d}"))
    ordered = parts.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.parquet(path, partitionBy=["shard", part_col])


def _ring_position(shard: int, replica: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _bigint_array(values: list[int]) -> Column:
    return collection_literal(values, "ARRAY<BIGINT>")


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _allocate_segments(
    nodes: list[VirtualNode], arc_offsets: list[int], capacities: list[int]
) -> list[_ShardSegment]:
    """Allocate each arc's rank range to shards.

    The number of segments is small because each one either exhausts an arc or fills a shard.
    """
    loads = [0] * len(capacities)
    next_rank = arc_offsets[:-1]
    segments = []
    pending = sorted(
        range(len(nodes)), key=lambda arc: (nodes[arc].replica, nodes[arc].shard)
    )
    for probe in count():
        pending = [arc for arc in pending if next_rank[arc] < arc_offsets[arc + 1]]
        if not pending:
            return sorted(segments)
        for arc in pending:
            shard = nodes[(arc + probe) % len(nodes)].shard
            num_rows = min(
                arc_offsets[arc + 1] - next_rank[arc], capacities[shard] - loads[shard]
            )
            if num_rows:
                segments.append(_ShardSegment(next_rank[arc], shard, loads[shard]))
                next_rank[arc] += num_rows
                loads[shard] += num_rows


def _with_rank_in_arc(df: DataFrame, max_arc_size: int) -> DataFrame:
    sort_keys = ["point", row_hash()]
    if max_arc_size > max_group_rows(df):
        return windows.row_number(df, ["arc"], sort_keys, "place")
    arc_window = Window.partitionBy("arc").orderBy(*sort_keys)
    return df.withColumn("place", row_number().over(arc_window))
