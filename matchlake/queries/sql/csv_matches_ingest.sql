-- uses: flat_lines
SELECT file_name, line_no, competition, season,
       fields[1]::BIGINT AS match_no, fields[2]::BIGINT AS round_no,
       TRY_CAST(if(length(dmy.y) = 4, '', if(dmy.y >= '69', '19', '20'))
                || nullif(dmy.y, '0000') || '-' || dmy.m || '-' || dmy.d AS DATE) AS match_date,
       fields[4] AS hour_text, fields[5] AS home, fields[6] AS away,
       TRY_CAST(regexp_extract(fields[7], '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT) AS home_score,
       TRY_CAST(regexp_extract(fields[8], '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT) AS away_score,
       fields[9] AS stadium
FROM (SELECT *, regexp_extract(fields[3], '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)$', ['d', 'm', 'y']) AS dmy
      FROM flat_lines
      WHERE kind = 'matches')
