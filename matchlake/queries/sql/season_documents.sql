-- Each landed file with its labelled values, which are null unless it is one JSON object.
SELECT file_name, arrived_at, TRY_CAST(regexp_extract(file_name, '\d{4}') AS BIGINT) AS season,
       map_entries(TRY_CAST(TRY_CAST(content AS JSON) AS MAP(TEXT, JSON))) AS labelled,
       [{'round_no': TRY_CAST(regexp_extract(e.key, '\d+') AS BIGINT), 'matches': e.value -> '$[*]'}
        FOR e IN labelled IF json_type(e.value) = 'ARRAY'] AS lists,
       flatten([l.matches FOR l IN lists]) AS entries
FROM season_files
