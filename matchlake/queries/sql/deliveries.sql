-- Bronze with typed scores, the date and the match key.
WITH split AS (
    SELECT *, regexp_extract(date_text, '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)$', ['d', 'm', 'y']) AS dmy
    FROM raw_matches
), dated AS (
    SELECT *, TRY_CAST(
        CASE WHEN length(dmy.y) = 4 THEN nullif(dmy.y, '0000')
             WHEN dmy.y >= '69' THEN '19' || dmy.y
             ELSE '20' || dmy.y END || '-' || dmy.m || '-' || dmy.d AS DATE) AS match_date
    FROM split
)
SELECT *, clubs.home AS home, clubs.away AS away,
       md5(concat_ws('_', season, round_no, clubs.home, clubs.away, match_date)) AS match_id,
       TRY_CAST(regexp_extract(goals.home, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT) AS home_score,
       TRY_CAST(regexp_extract(goals.away, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT) AS away_score
FROM dated
