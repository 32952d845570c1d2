"""The JSON Lines feed of new and corrected matches.

Each line is a match in season document format, plus its ``competition``, ``season`` and ``round``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_variant_get

from matchlake import schemas
from matchlake.functions import variants
from matchlake.functions.numbers import score
from matchlake.scaling import windows
from matchlake.scaling.filters import filter_without_pushdown
from matchlake.schemas import SCORES, SIDES
from matchlake.sources.match_json import with_parsed_json, with_match_columns

_LINE_COLUMNS = ("line_id", "landed_at", "competition", "season", "round_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON Lines as ``line_id``, ``landed_at`` (file modification time) and ``line``.

    IDs are ordered by landing time, file path and position in the file, so later lines take
    precedence.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
        "value AS line",
    )
    numbered_df = windows.row_number(lines_df, [], lines_df.columns[:-1], "line_id")
    return numbered_df.select("line_id", "landed_at", "line")


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files in which each record wraps a ``line`` with its ID and landing time."""
    return spark.read.schema(schemas.MATCH_LINES).json(path, mode="FAILFAST")


def feed_matches(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into Bronze columns, plus ``attendance`` where present."""
    attendance = variants.json_integer(col("match.attendance")).alias("attendance")
    valid_df = filter_without_pushdown(_parse_lines(lines_df), "reason IS NULL").select(
        *_LINE_COLUMNS, "match", attendance
    )
    return with_match_columns(valid_df, "competition", "season", "round", "attendance")


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their raw text and rejection ``reason``."""
    validated_df = _parse_lines(lines_df).select(
        "line_id", "landed_at", "line", "reason"
    )
    return filter_without_pushdown(validated_df, "reason IS NOT NULL")


def feed_results(lines_df: DataFrame) -> DataFrame:
    """Extract the clubs and scores from valid lines in which both clubs are JSON strings."""
    columns = []
    for side in SIDES:
        club = try_variant_get("match.clubs", f"$.{side}", "variant")
        columns.append(variants.json_string(club).alias(side))
        goals = try_variant_get("match.goals", f"$.{side}", "variant")
        columns.append(variants.json_text(goals).alias(f"{side}_score"))
    raw_results_df = _parse_lines(lines_df).select(*_LINE_COLUMNS, *columns, "reason")
    valid_df = filter_without_pushdown(
        raw_results_df, "reason IS NULL AND home IS NOT NULL AND away IS NOT NULL"
    )
    scores = {name: score(col(name)) for name in SCORES}
    return valid_df.withColumns(scores).drop("reason")


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    marked_json = variants.mark_numbers("line")
    parsed_df = with_parsed_json(
        lines_df, marked_json, "match", variants.VARIANT_MAP_TYPE
    ).withColumns(
        {
            "competition": variants.json_string(col("match.competition")),
            "season": variants.json_integer(col("match.season")),
            "round_no": variants.json_integer(col("match.round")),
        }
    )
    return parsed_df.selectExpr(
        "*",
        """CASE WHEN match IS NULL THEN 'BAD_JSON'
                WHEN competition IS NULL THEN 'BAD_COMPETITION'
                WHEN season IS NULL THEN 'BAD_SEASON'
                WHEN round_no IS NULL THEN 'BAD_ROUND' END AS reason""",
    )
