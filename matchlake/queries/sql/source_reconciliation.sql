-- uses: source_club_names as names, folded_names, csv_matches_ingest, dedup_matches
WITH flat AS (
    SELECT competition, season, round_no, h.folded AS home, a.folded AS away, home_score, away_score
    FROM csv_matches_ingest m
    LEFT JOIN folded_names h ON h.raw_name = m.home
    LEFT JOIN folded_names a ON a.raw_name = m.away
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, round_no, h.folded, a.folded)
), nested AS (
    SELECT * FROM dedup_matches SEMI JOIN flat USING (competition, season)
)
SELECT coalesce(f.competition, n.competition) AS competition,
       coalesce(f.season, n.season) AS season, coalesce(f.round_no, n.round_no) AS round_no,
       coalesce(f.home, n.home) AS home, coalesce(f.away, n.away) AS away,
       f.home_score AS csv_home_score, f.away_score AS csv_away_score,
       n.home_score AS json_home_score, n.away_score AS json_away_score,
       CASE WHEN n.season IS NULL THEN 'ONLY_CSV'
            WHEN f.season IS NULL THEN 'ONLY_JSON'
            WHEN f.home_score IS DISTINCT FROM n.home_score THEN 'DIFFERS'
            WHEN f.away_score IS DISTINCT FROM n.away_score THEN 'DIFFERS'
            ELSE 'AGREE' END AS status
FROM flat f FULL JOIN nested n
  ON f.competition = n.competition AND f.season = n.season AND f.round_no = n.round_no
 AND f.home IS NOT DISTINCT FROM n.home AND f.away IS NOT DISTINCT FROM n.away
