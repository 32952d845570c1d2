-- uses: feed_objects
SELECT line_id, competition, season, round_no,
       if(json_type(m -> 'clubs') = 'OBJECT', m ->> '$.clubs.home', '') AS home,
       if(json_type(m -> 'clubs') = 'OBJECT', m ->> '$.clubs.away', '') AS away,
       if(json_type(m -> 'goals') = 'OBJECT', m ->> '$.goals.home', '') AS home_goals,
       if(json_type(m -> 'goals') = 'OBJECT', m ->> '$.goals.away', '') AS away_goals,
       m ->> 'date' AS date_text, coalesce(json_array_length(m -> 'stats'), 0)::INT AS stat_entries,
       if(json_type(m -> 'attendance') LIKE '%BIGINT', TRY_CAST(m ->> 'attendance' AS BIGINT), NULL)
           AS attendance
FROM feed_objects
