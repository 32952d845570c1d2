-- uses: flat_lines
SELECT competition, season, fields[1]::BIGINT AS match_no,
       count(*) FILTER (kind = 'goals') AS goals,
       count(*) FILTER (kind = 'cards' AND fields[4] = 'yellow') AS yellow_cards,
       count(*) FILTER (kind = 'cards' AND fields[4] = 'red') AS red_cards,
       count(*) FILTER (kind = 'stats') AS stat_rows,
       (sum(TRY_CAST(regexp_extract(fields[4], '^\d{1,9}$') AS INT))
            FILTER (kind = 'stats'))::BIGINT AS shots,
       bool_or(kind = 'matches') AS has_match
FROM flat_lines
GROUP BY competition, season, match_no
HAVING bool_or(kind <> 'matches')
