-- uses: flat_lines, detail_club_names as names, folded_names, csv_matches_ingest, dedup_matches
-- uses: fact_goal, fact_card, fact_stat
WITH nested AS (
    SELECT record_id, 'goals' AS kind, is_home FROM fact_goal
    UNION ALL SELECT record_id, 'cards', is_home FROM fact_card
    UNION ALL SELECT record_id, 'stats', true FROM fact_stat WHERE trim(home_value, ' ') <> ''
    UNION ALL SELECT record_id, 'stats', false FROM fact_stat WHERE trim(away_value, ' ') <> ''
), numbers AS (
    SELECT competition, season, round_no, h.folded AS home, a.folded AS away,
           arg_max(match_no, line_no) AS match_no
    FROM csv_matches_ingest m
    LEFT JOIN folded_names h ON h.raw_name = m.home
    LEFT JOIN folded_names a ON a.raw_name = m.away
    GROUP BY ALL
), flat AS (
    SELECT record_id, kind, coalesce(c.folded = d.home, false) AS is_home,
           unnest(CASE kind WHEN 'goals' THEN fields[4:4] WHEN 'cards' THEN fields[5:5]
                            WHEN 'stats' THEN fields[4:9] END) AS detail
    FROM dedup_matches d
    JOIN numbers n ON (n.competition, n.season, n.round_no) = (d.competition, d.season, d.round_no)
     AND n.home IS NOT DISTINCT FROM d.home AND n.away IS NOT DISTINCT FROM d.away
    JOIN (SELECT DISTINCT * EXCLUDE (line_no) FROM flat_lines) l
      ON (l.competition, l.season, TRY_CAST(l.fields[1] AS BIGINT))
       = (n.competition, n.season, n.match_no)
    JOIN folded_names c ON c.raw_name = l.fields[3]
    WHERE c.folded IN (d.home, d.away)
), counted AS (
    SELECT record_id, kind, source, count(*) FILTER (is_home) AS home_entries,
           count(*) FILTER (NOT is_home) AS away_entries
    FROM (SELECT *, 'JSON' AS source FROM nested
          UNION ALL SELECT record_id, kind, is_home, 'CSV' FROM flat WHERE trim(detail, ' ') <> '')
    GROUP BY record_id, kind, source
    QUALIFY source = max(source) OVER (PARTITION BY record_id, kind)
)
SELECT record_id, kind, coalesce(source, 'NONE') AS source,
       coalesce(home_entries, 0) AS home_entries, coalesce(away_entries, 0) AS away_entries
FROM (SELECT record_id, unnest(['goals', 'cards', 'stats']) AS kind FROM dedup_matches)
LEFT JOIN counted USING (record_id, kind)
