SELECT DISTINCT md5(upper(trim(stadium, ' '))) AS stadium_id, stadium
FROM raw_matches
WHERE trim(stadium, ' ') <> ''
