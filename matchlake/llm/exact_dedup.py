"""Sort-based exact deduplication on the full text.

The normalized bytes are range-partitioned using splitters (partition boundaries) chosen from a
sample. Spark's external sort makes equal texts adjacent within each partition, and every text is
compared in full with the previous one. The texts are shuffled once, and no Python runs on the
executors.

A splitter is a fixed-width key: a text's prefix, then its digest, then a hash of its id. The digest
spreads out texts with a common prefix and the id hash salts very large duplicate groups, so
partitions stay balanced even on skewed data. A group that spans partitions lies at their
boundaries, and those boundary rows are also compared in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lag,
    lead,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    xxhash64,
)

from matchlake.llm.columns import collection_literal, bisect_right, or_empty
from matchlake.llm.rows import row_hash, unpack_rows
from matchlake.scaling.scratch import materialize
from matchlake.scaling.sizes import shuffle_partitions

_SPLITTER_BYTES = 32
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000
_MAX_RANGES = 100_000

# Matches every run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"\s{2,}|[\t-\r]"


def mark_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Label every row with the id of the row to keep from its duplicate group.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a
    single space. The smallest id is kept. Returns the id, ``keep_id``, ``group_size``, ``kept`` and
    the ``text_sha256`` of the normalized text.

    Null and empty texts form one group, and long texts are never truncated. Exactly one row per
    group is kept, even if its id is duplicated or all ids in the group are null. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    grouped = _group_duplicates(docs, struct(id_column), id_column, text)
    output_columns = ("keep_id", "group_size", "kept", "text_sha256")
    return unpack_rows(grouped, **{name: col(name) for name in output_columns})


def drop_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all columns unchanged."""
    return unpack_rows(
        _group_duplicates(docs, struct("*"), id_column, text).filter("kept")
    )


def _group_duplicates(
    docs: DataFrame, payload: Column, id_column: str, text: str
) -> DataFrame:
    def add_keys(df: DataFrame) -> DataFrame:
        content = regexp_replace(or_empty(text), _IRREGULAR_SPACE, " ").cast("binary")
        df = df.select(
            payload.alias("row"), col(id_column).alias("id"), content.alias("content")
        )
        return df.withColumn("text_sha256", sha2("content", 256))

    num_ranges = min(shuffle_partitions(docs), _MAX_RANGES)
    fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / max(docs.count(), 1)
    splitters = _choose_splitters(
        add_keys(docs.sample(min(fraction, 1.0), seed=0)), num_ranges
    )
    range_id = bisect_right(
        collection_literal(splitters, "ARRAY<STRING>"), _splitter_key(), num_ranges
    )
    partitioned = (
        add_keys(docs)
        .withColumn("range", range_id)
        .repartitionById(num_ranges, "range")
    )
    return _merge_boundary_groups(materialize(_runs(partitioned)))


def _content_key() -> Column:
    prefix = F.hex(substring("content", 1, _SPLITTER_BYTES))
    return concat(rpad(prefix, 2 * _SPLITTER_BYTES, "0"), "text_sha256")


def _splitter_key() -> Column:
    return concat(_content_key(), F.hex(xxhash64("id")))


def _choose_splitters(sample: DataFrame, num_ranges: int) -> list[str]:
    keys = sorted(key for (key,) in sample.select(_splitter_key()).collect())
    return (
        [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)]
        if keys
        else []
    )


def _runs(partitioned: DataFrame) -> DataFrame:
    """Find runs of equal texts within each sorted partition.

    Only the first and last row of a partition retain their ``content``.
    """
    range_window = Window.partitionBy("range")
    sort_window = range_window.orderBy(
        _content_key(), "content", asc_nulls_last("id"), row_hash()
    )
    flagged = partitioned.withColumns(
        {
            "place": row_number().over(sort_window),
            "leads": ~col("content").eqNullSafe(lag("content").over(sort_window)),
            "last": lead("range").over(sort_window).isNull(),
        }
    )
    cumulative_window = range_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = flagged.withColumn(
        "content", expr("IF(place = 1 OR last, content, NULL)")
    )
    numbered = numbered.withColumn("run", count_if("leads").over(cumulative_window))
    run_window = Window.partitionBy("range", "run")
    stats = {
        "keep_id": F.min("id").over(run_window),
        "group_size": count("*").over(run_window),
    }
    return numbered.withColumns(stats).drop("place", "last")


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    boundary_runs = runs.filter("content IS NOT NULL").dropDuplicates(["range", "run"])
    content_window = Window.partitionBy("content")
    merged_stats = boundary_runs.select(
        "range",
        "run",
        F.min("keep_id").over(content_window).alias("joint_id"),
        F.sum("group_size").over(content_window).alias("joint_size"),
    )
    # Safe to broadcast: at most two small rows per partition.
    df = runs.drop("content").join(broadcast(merged_stats), ["range", "run"], "left")
    df = df.withColumns(
        {
            "keep_id": coalesce("joint_id", "keep_id"),
            "group_size": coalesce("joint_size", "group_size"),
        }
    )
    return df.withColumn("kept", expr("leads AND id <=> keep_id"))
