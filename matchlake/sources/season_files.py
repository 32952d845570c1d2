"""Season documents: JSON objects that map round labels to arrays of matches.

Input DataFrames have ``file_name`` and ``content`` columns. File names have the form
``COMPETITION-YYYY.json``. A file is accepted or rejected as a whole, and is parsed, validated and
flattened in the task that reads it.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    size,
    transform,
    when,
)

from matchlake.frames import create_small_df
from matchlake.functions import variants
from matchlake.scaling import windows
from matchlake.scaling.scratch import materialize
from matchlake.sources.match_json import with_parsed_json, with_match_columns

ACCEPTED = "OK"

# Exceeds the number of matches that fit in the largest document Spark can parse.
_IDS_PER_FILE = 1 << 26


def extract_season(file_name: Column | str) -> Column:
    """Extract the first four consecutive digits of a file name, or null if there are none."""
    return regexp_substr(file_name, lit("[0-9]{4}")).cast("bigint")


def round_of(label: Column | str) -> Column:
    """Extract the first number in a label like ``3``, ``3a Rodada`` or ``Rodada 03``, or null."""
    return regexp_substr(label, lit("[0-9]+")).try_cast("bigint")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status, with round, match and skipped label counts for accepted files."""
    counts = {
        "rounds": size(array_distinct(transform("lists.label", round_of))),
        "matches": expr("size(flatten(lists.matches))"),
        "skipped_labels": expr("size(document) - size(lists)"),
    }
    is_accepted = col("status") == ACCEPTED
    return _with_validation_status(_parse_files(files, variants.ANY_OBJECT)).select(
        "file_name",
        "status",
        "season",
        *(
            when(is_accepted, count).cast("bigint").alias(name)
            for name, count in counts.items()
        ),
    )


def bronze_matches(
    files: DataFrame,
    arrivals_df: DataFrame,
    first_record_id: int = 0,
    observation: Observation | None = None,
) -> DataFrame:
    """Parse accepted files into Bronze rows with lineage, applying defaults to malformed fields.

    Both DataFrames follow ``landing.Delivery``, and a file's arrival time becomes ``ingested_at``.
    IDs are ordered by arrival time, file name and position in the file, so every load resolves the
    same latest version of a match. ``observation`` collects the files that produce no rows, for
    use by ``rejected_files``.
    """
    # Materializing gives Spark the size of the file number table, so the join avoids shuffling
    # file contents unless there are very many files.
    numbered_df = windows.row_number(
        arrivals_df, [], ["arrived_at", "file_name", "address"], "number"
    )
    files = files.join(
        materialize(numbered_df.select("address", "number")), "address", "left"
    )
    marked_df = files.withColumn("content", variants.mark_numbers("content"))
    validated_df = _with_validation_status(
        _parse_files(marked_df, variants.VARIANT_MAP_TYPE)
    ).drop("content", "document")
    if observation:
        has_rows = (
            f"status = '{ACCEPTED}' AND exists(lists, list -> size(list.matches) > 0)"
        )
        files_without_rows = expr(
            f"collect_set(if({has_rows}, NULL, struct(file_name, status))) AS files"
        )
        validated_df = validated_df.observe(observation, files_without_rows)
    # Exploding a bare column would make Spark infer a filter on it, which parses the JSON again.
    exploded_df = validated_df.selectExpr(
        "*",
        f"""posexplode(if(status = '{ACCEPTED}', flatten(transform(lists, list ->
                transform(list.matches, match -> struct(list.label, match)))), NULL))""",
    )
    return with_match_columns(
        exploded_df.select(
            expr(
                f"{first_record_id} + (number - 1) * {_IDS_PER_FILE} + pos AS record_id"
            ),
            regexp_extract("file_name", "(?s)^(.*)-", 1).alias("competition"),
            "season",
            round_of("col.label").alias("round_no"),
            "col.match",
            col("file_name").alias("source_file"),
            col("arrived_at").alias("ingested_at"),
        )
    )


def rejected_files(
    names_df: DataFrame, bronze_df: DataFrame, observation: Observation
) -> DataFrame:
    """Return the ``file_name`` and ``status`` of each listed file rejected by the Bronze load.

    Files are not parsed again. A file that appears in neither ``bronze_df`` nor ``observation``
    must be empty, since Spark skips empty files.
    """
    ddl = "file_name STRING, status STRING"
    observed_df = create_small_df(
        names_df.sparkSession, observation.get.get("files", []), ddl
    )
    processed_df = bronze_df.select(col("source_file").alias("file_name")).union(
        observed_df.select("file_name")
    )
    empty_files_df = names_df.join(
        processed_df.distinct(), "file_name", "left_anti"
    ).withColumn("content", lit(""))
    empty_status_df = validate_files(empty_files_df).select(observed_df.columns)
    return observed_df.filter(col("status") != ACCEPTED).union(empty_status_df)


def shape_profile(files: DataFrame) -> DataFrame:
    """Count matches by season, field and JSON type.

    Rejected files are included if they parse, since schema drift is often why they were rejected.
    """
    documents_df = _parse_files(files, variants.VARIANT_MAP_TYPE).filter(
        "season IS NOT NULL"
    )
    matches_df = documents_df.selectExpr(
        "season", "explode(flatten(lists.matches)) AS match"
    )
    fields_df = matches_df.filter("match IS NOT NULL").selectExpr(
        "season", "posexplode_outer(match) AS (place, field, value)"
    )
    json_type = variants.json_type(col("value")).alias("json_type")
    type_counts_df = fields_df.groupBy("season", "field", json_type).agg(
        F.count("*").alias("matches"),
        expr("count_if(nvl(place, 0) = 0) AS first_fields"),
    )
    # Each match has exactly one first field (null if the match is empty), so summing those counts
    # the matches without a second parse.
    profile_df = windows.with_group_aggregates(
        type_counts_df, ["season"], {"season_matches": F.sum("first_fields")}
    )
    return profile_df.filter("field IS NOT NULL").drop("first_fields")


def _parse_files(files: DataFrame, match_type: str) -> DataFrame:
    """Add the parsed ``document`` and its ``lists`` of matches. Non-object entries become null."""
    parsed_df = with_parsed_json(
        files, "content", "document", f"MAP<STRING, ARRAY<{match_type}>>"
    )
    return parsed_df.withColumn("season", extract_season("file_name")).selectExpr(
        "*",
        """transform(filter(map_entries(document), entry -> entry.value IS NOT NULL),
                     entry -> struct(entry.key AS label, entry.value AS matches)) AS lists""",
    )


def _with_validation_status(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN file_name NOT LIKE '%-%.json' THEN 'IGNORED'
                 WHEN season IS NULL THEN 'NO_SEASON'
                 WHEN lists IS NULL THEN 'BAD_JSON'
                 WHEN exists(lists.label, label -> label NOT RLIKE '[0-9]') THEN 'BAD_ROUND'
                 WHEN exists(flatten(lists.matches), match -> match IS NULL) THEN 'BAD_MATCH'
                 ELSE '{ACCEPTED}' END AS status""",
    )
