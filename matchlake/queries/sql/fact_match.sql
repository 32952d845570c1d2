-- uses: deliveries
SELECT record_id, match_id, competition, season, round_no, match_date, hour_text, home, away,
       home_score, away_score,
       CASE WHEN home_score > away_score THEN home
            WHEN away_score > home_score THEN away
            ELSE 'EMPATE' END AS winner,
       home_score = away_score AS is_draw,
       stadium, coach.home AS home_coach, coach.away AS away_coach,
       formation.home AS home_formation, formation.away AS away_formation, source_file, ingested_at
FROM deliveries
