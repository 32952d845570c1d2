-- uses: season_documents, season_file_validation
-- The Bronze rows of the accepted season files.
WITH rounds AS (
    SELECT file_name, season, arrived_at, unnest(lists) AS list
    FROM season_documents
    WHERE file_name IN (SELECT file_name FROM season_file_validation WHERE status = 'OK')
), repaired AS (
    SELECT *,
           [if(json_type(m -> f) = 'OBJECT',
               {'home': m -> f ->> 'home', 'away': m -> f ->> 'away'}, {'home': '', 'away': ''})
            FOR f IN ['clubs', 'goals', 'coach', 'formation']] AS pairs,
           [json_transform(m -> ('$.cards.' || f),
                '[{"player": "TEXT", "position": "TEXT", "number": "TEXT", "time": "TEXT"}]')
            FOR f IN ['home.yellow', 'home.red', 'away.yellow', 'away.red']] AS shown,
           [json_transform(m -> 'goalsPlayer' -> f, '[{"player": "TEXT", "gols": ["TEXT"]}]')
            FOR f IN ['home', 'away']] AS scored
    FROM (SELECT * EXCLUDE (list), list.round_no, unnest(list.matches) AS m FROM rounds)
)
SELECT row_number() OVER () AS record_id, regexp_extract(file_name, '^(.*)-', 1) AS competition,
       season, round_no, pairs[1] AS clubs, pairs[2] AS goals,
       {'home': {'yellow': shown[1], 'red': shown[2]},
        'away': {'yellow': shown[3], 'red': shown[4]}} AS cards,
       m ->> 'hour' AS hour_text, m ->> 'date' AS date_text, pairs[3] AS coach,
       pairs[4] AS formation, {'home': scored[1], 'away': scored[2]} AS goals_player,
       m ->> 'stadium' AS stadium,
       json_transform(m -> 'stats', '[{"home": "TEXT", "stat": "TEXT", "away": "TEXT"}]') AS stats,
       file_name AS source_file, arrived_at AS ingested_at
FROM repaired
