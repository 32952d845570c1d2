"""Mix sources to target weights using exact token budgets.

Every document gets a pseudorandom hash key. Each source is sorted by that key and truncated where
the running total of document sizes reaches its budget. If the budget exceeds the source's size,
full epochs are taken first.

The keys are uniformly distributed, so equal slices of the key space give balanced ranges even when
source sizes are skewed. Prefix sums are computed within each range and offset by the totals of the
preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matchlake.frames import create_small_df
from matchlake.llm.columns import first_words, word_count
from matchlake.llm.rows import pack_rows, row_hash, unpack_rows
from matchlake.scaling import windows
from matchlake.scaling.joins import lookup_join
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import shuffle_partitions

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]

_RANGES_PER_PARTITION = 4


def explicit_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign source weights from a mapping. Unlisted sources are treated as having weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        return lookup_join(sources, weights_df, ["source"])

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights from ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = windows.row_number(sources, [], [asc_nulls_last("source")], "place")
        index = ((col("place") - 1) % len(pattern)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, pattern)))[index]).drop(
            "place"
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    id_column: str = "doc_id",
    source: str = "source",
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (tokens sampled) to each row.

    ``budget`` defaults to the corpus's token count and is split across sources by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to
    the other sources by weight. Each source contributes exactly its rounded target, so at most one
    of its documents is truncated. The result depends on the seed but not on partitioning.

    Null is treated as a separate source. Null or negative sizes and weights count as 0 and
    contribute no tokens. Duplicate rows are separate documents, ordered deterministically by
    content. Empty input returns no rows. Other columns pass through unless their names collide with
    an output column.
    """
    df = pack_rows(
        docs,
        source=col(source).cast("string"),
        size=greatest(size.cast("bigint"), lit(0)),
        key=xxhash64(lit(seed), id_column),
    )
    range_bits = (shuffle_partitions(docs) * _RANGES_PER_PARTITION).bit_length()
    # Match the materialized totals' exact key type so the join and the window share one shuffle.
    key_range = struct("source", shiftright("key", 64 - range_bits))
    df = df.withColumn(
        "range", key_range.cast("STRUCT<source: STRING, number: BIGINT>")
    )

    range_totals = materialize(
        df.groupBy("range").agg(F.sum("size").alias("range_size"))
    )
    ranges = range_totals.select("*", "range.*")
    sources = materialize(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    )
    ranges = windows.running_totals(
        ranges, ["source"], ["number"], {"end": col("range_size")}
    )
    ranges = lookup_join(
        ranges, _allocate_token_budget(weights(sources), budget, max_epochs), ["source"]
    )

    range_window = Window.partitionBy("range").orderBy("key", row_hash())
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start_offset = expr("end - range_size - size") + running_total
    with_offsets = (
        df.drop("source").join(ranges, "range").withColumn("before", start_offset)
    )
    return unpack_rows(
        with_offsets,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=expr("epochs * size + greatest(0, least(size, rest - before))"),
    )


def mix_corpus(
    docs: DataFrame,
    weights: Weights,
    text: str = "text",
    length: str | None = None,
    **options: str | int | None,
) -> DataFrame:
    """Return the mixed corpus with the input's columns, measuring document size in words.

    Accepts the same options as ``plan_mix``. A document appears once per epoch that includes it,
    and is dropped if it has no words. The document that crosses a source's budget is truncated
    after the last word taken, and its ``length`` column, if given, gets the new character count.
    """
    id_column = options.pop("id_column", "doc_id")
    source = options.pop("source", "source")
    packed = pack_rows(docs, doc_id=col(id_column), source=col(source))
    plan = plan_mix(packed, weights, word_count(col("row")[text]), **options)
    remaining_words = explode(expr("IF(taken > 0, sequence(taken, 1, -size), NULL)"))
    exploded = plan.select("row", "size", remaining_words.alias("left"))

    truncated_text = first_words(col("row")[text], col("left"))
    truncated_row = col("row").withField(text, truncated_text)
    if length:
        truncated_row = truncated_row.withField(length, F.length(truncated_text))
    output_row = when(col("left") < col("size"), truncated_row).otherwise(col("row"))
    return unpack_rows(exploded.select(output_row.alias("row")))


def _allocate_token_budget(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Return each source's ``target``, also rounded and split into ``epochs`` and ``rest`` tokens.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. If the first k are
    capped, the fill level for the others is the remaining budget divided by the remaining weight.
    The correct k is the one that maximizes this level.
    """
    sources = sources.withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "ceiling": col("source_size") * max_epochs,
        }
    )
    fill_order = [desc_nulls_first(try_divide("ceiling", "weight")), col("source")]
    uncapped_totals = {"open_weight": col("weight"), "room": col("ceiling")}
    sources = materialize(
        windows.running_totals(sources, [], fill_order, uncapped_totals)
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    capped_tokens = corpus_size * max_epochs - col("room")
    remaining_budget = (corpus_size if budget is None else budget) - capped_tokens
    fill_level = (
        sources.agg(F.max(try_divide(remaining_budget, "open_weight"))).first()[0]
        or 0.0
    )

    sources = sources.withColumn("target", least("ceiling", col("weight") * fill_level))
    target_tokens = "CAST(round(target) AS BIGINT)"
    epoch_size = "greatest(source_size, 1)"
    return sources.selectExpr(
        "source",
        "source_size",
        "target",
        f"{target_tokens} DIV {epoch_size} AS epochs",
        f"{target_tokens} % {epoch_size} AS rest",
    )
