"""Explicit schemas as DDL strings, so that jobs avoid a schema inference pass over their input."""

PAIR = "STRUCT<home: STRING, away: STRING>"
CARD_LIST = (
    "ARRAY<STRUCT<player: STRING, position: STRING, number: STRING, time: STRING>>"
)
SIDE_CARDS = f"STRUCT<yellow: {CARD_LIST}, red: {CARD_LIST}>"
CARDS = f"STRUCT<home: {SIDE_CARDS}, away: {SIDE_CARDS}>"
SCORER_LIST = "ARRAY<STRUCT<player: STRING, gols: ARRAY<STRING>>>"
SCORERS = f"STRUCT<home: {SCORER_LIST}, away: {SCORER_LIST}>"
STAT_LIST = "ARRAY<STRUCT<home: STRING, stat: STRING, away: STRING>>"

RAW_MATCHES = f"""
    record_id BIGINT, competition STRING, season BIGINT, round_no BIGINT,
    clubs {PAIR}, goals {PAIR}, cards {CARDS}, hour_text STRING, date_text STRING,
    coach {PAIR}, formation {PAIR}, goals_player {SCORERS}, stadium STRING, stats {STAT_LIST},
    source_file STRING, ingested_at TIMESTAMP
"""

# Bronze schema as loaded from season files, including unmapped fields and the raw match JSON.
BRONZE = f"{RAW_MATCHES}, extra_fields STRING, match_json STRING"

SEASON_FILES = "file_name STRING, arrived_at TIMESTAMP, content STRING"

MATCH_LINES = "line_id BIGINT, landed_at TIMESTAMP, line STRING"

CSV_LINES = "file_name STRING, line_no BIGINT, line STRING"

MATCH_EVENTS = """
    event_id BIGINT, fixture_id BIGINT, competition STRING, season BIGINT, round_no BIGINT,
    home STRING, away STRING, side STRING, event_type STRING, player STRING, minute_text STRING,
    event_time TIMESTAMP, received_at TIMESTAMP
"""

AUDIT_LOG = """
    execution_id STRING, stage STRING, task_name STRING, start_time STRING, end_time STRING,
    status STRING, records_processed BIGINT, source_path STRING, target_path STRING,
    message STRING, log_time STRING
"""

SIDES = ("home", "away")
SCORES = ("home_score", "away_score")

# Columns that identify a league table.
LEAGUE = ("competition", "season")

# Natural key of a match, since no source provides a unique match ID.
MATCH_KEY = (*LEAGUE, "round_no", *SIDES)
