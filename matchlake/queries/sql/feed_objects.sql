-- The accepted lines of the match feed, parsed as m.
SELECT line_id, landed_at, m, m ->> 'competition' AS competition,
       TRY_CAST(m ->> 'season' AS BIGINT) AS season, TRY_CAST(m ->> 'round' AS BIGINT) AS round_no
FROM (SELECT *, TRY_CAST(line AS JSON) AS m FROM match_lines)
WHERE json_type(m -> 'competition') = 'VARCHAR'
  AND json_type(m -> 'season') LIKE '%BIGINT' AND json_type(m -> 'round') LIKE '%BIGINT'
