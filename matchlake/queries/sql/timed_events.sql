-- uses: player_events
-- Goals and cards with their minute, null if unreadable, and their added time.
SELECT *, if(TRY_CAST(parts.m AS DOUBLE) <= 120, TRY_CAST(parts.m AS INT), NULL) AS minute_no,
       coalesce(TRY_CAST(parts.a AS DOUBLE), 0) AS added
FROM (SELECT *, regexp_extract(minute_text, '^ *(\d+)(?:\+(\d+))?', ['m', 'a']) AS parts
      FROM player_events)
