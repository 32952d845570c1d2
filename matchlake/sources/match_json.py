"""Parse JSON strictly and convert matches to Bronze columns, with defaults for malformed fields."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    map_filter,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from matchlake import schemas
from matchlake.functions import variants
from matchlake.session import DUPLICATE_JSON_KEY_SETTINGS, session_settings

# Maps match JSON fields to their Bronze column names.
MATCH_FIELDS = {
    "clubs": "clubs",
    "goals": "goals",
    "cards": "cards",
    "hour": "hour_text",
    "date": "date_text",
    "coach": "coach",
    "formation": "formation",
    "goalsPlayer": "goals_player",
    "stadium": "stadium",
    "stats": "stats",
}

_EMPTY_PAIR = "named_struct('home', '', 'away', '')"
_NO_CARDS = "named_struct('yellow', array(), 'red', array())"

_END_SENTINEL = uuid.uuid4().hex


def with_parsed_json(
    df: DataFrame, json_col: Column | str, output_col: str, data_type: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless it is one ``data_type`` value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be a sentinel that no
    input contains. If an object has duplicate keys, the last value is kept.
    """
    parsed_array = try_parse_json(
        concat(lit("["), json_col, lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    value = when(is_single_value, try_variant_get(output_col, "$[0]", data_type))
    # The parser reads this setting when the column is added.
    with session_settings(df.sparkSession, DUPLICATE_JSON_KEY_SETTINGS):
        return df.withColumn(output_col, parsed_array).withColumn(output_col, value)


def with_match_columns(df: DataFrame, *other_known_fields: str) -> DataFrame:
    """Expand ``match``, a ``MAP<STRING, VARIANT>`` with number markers, into its Bronze columns.

    A home/away pair that is not an object defaults to two empty strings, and malformed cards,
    scorers or statistics default to empty arrays. Unmapped fields go into ``extra_fields`` as a JSON
    object. ``match_json`` holds the full match without defaults, so no source data is lost.
    """

    def cast_field_sql(name: str, data_type: str) -> str:
        return f"try_cast(fields['{name}'] AS {data_type})"

    def pair_column(name: str) -> Column:
        return expr(
            f"nvl({cast_field_sql(name, schemas.PAIR)}, {_EMPTY_PAIR}) AS {name}"
        )

    def scorers_sql(side: str) -> str:
        array_sql = f"try_variant_get(fields['goalsPlayer'], '$.{side}', '{schemas.SCORER_LIST}')"
        return f"nvl({array_sql}, array()) AS {side}"

    default_cards = f"named_struct('home', {_NO_CARDS}, 'away', {_NO_CARDS})"
    extra_fields = map_filter(
        "match", lambda name, _: ~name.isin(*MATCH_FIELDS, *other_known_fields)
    )
    columns = [
        pair_column("clubs"),
        pair_column("goals"),
        expr(
            f"nvl({cast_field_sql('cards', schemas.CARDS)}, {default_cards}) AS cards"
        ),
        expr(f"{cast_field_sql('hour', 'STRING')} AS hour_text"),
        expr(f"{cast_field_sql('date', 'STRING')} AS date_text"),
        pair_column("coach"),
        pair_column("formation"),
        expr(f"struct({scorers_sql('home')}, {scorers_sql('away')}) AS goals_player"),
        expr(f"{cast_field_sql('stadium', 'STRING')} AS stadium"),
        expr(f"nvl({cast_field_sql('stats', schemas.STAT_LIST)}, array()) AS stats"),
        variants.restore_numbers(to_json(extra_fields)).alias("extra_fields"),
        variants.restore_numbers(col("text")).alias("match_json"),
    ]
    match_index = df.columns.index("match")
    serialized_df = df.withColumn("text", to_json("match"))
    unmarked_df = serialized_df.withColumn(
        "fields", variants.strip_number_markers(col("match"), col("text"))
    )
    return unmarked_df.select(
        *df.columns[:match_index], *columns, *df.columns[match_index + 1 :]
    )
