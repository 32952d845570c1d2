"""Backfill jobs for data missing from Silver: unknown fields and historical match details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import gap_fill
from matchlake.operators.unknown_fields import extract_unknown_fields
from matchlake.plans.lake import Lake
from matchlake.scaling.scratch import materialize, scratch_scope
from matchlake.sources.flat_files import parse_flat_lines
from matchlake.sources.tables import overwrite_all


def recover_unknown_fields(lake: Lake) -> DataFrame:
    """Write the unknown fields of all Bronze matches to a side table and return its rows."""
    table = lake.side_table("backfills", "unknown_fields")
    with scratch_scope():
        values = extract_unknown_fields(lake.table("matches").read())
        table.overwrite(values)
    return table.read(values.schema)


def fill_detail_gaps(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write goals, cards and statistics backfilled from flat files; return each match's sources.

    Identical lines within a file are deduplicated.
    """
    bronze = lake.table("matches").read()
    matches = materialize(
        gap_fill.join_flat_matches(bronze, parse_flat_lines(lines, "matches"))
    )
    superseded = gap_fill.superseded_deliveries(bronze, matches)
    deduped_lines = lines.groupBy("file_name", "line").agg(
        F.max("line_no").alias("line_no")
    )
    tables = {
        kind: lake.side_table("backfills", kind) for kind in gap_fill.DETAIL_COLUMNS
    }
    outputs = {
        table: gap_fill.backfill_details(
            kind, matches, bronze, parse_flat_lines(deduped_lines, kind), superseded
        )
        for kind, table in tables.items()
    }
    overwrite_all(outputs)
    backfilled = {
        kind: table.read(outputs[table].schema) for kind, table in tables.items()
    }
    return gap_fill.detail_sources(matches, backfilled)
