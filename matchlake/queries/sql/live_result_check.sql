-- uses: finished_fixtures, deliveries
SELECT fixture_id, f.home_score AS live_home, f.away_score AS live_away, record_id,
       d.home_score AS stored_home, d.away_score AS stored_away,
       CASE WHEN record_id IS NULL THEN 'NO_MATCH'
            WHEN stored_home IS NULL OR stored_away IS NULL THEN 'NO_SCORE'
            WHEN stored_home = live_home AND stored_away = live_away THEN 'AGREE'
            ELSE 'DIFFERS' END AS verdict
FROM finished_fixtures f LEFT JOIN deliveries d USING (competition, season, round_no, home, away)
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY ingested_at DESC, record_id DESC) = 1
