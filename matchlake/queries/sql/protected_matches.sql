-- uses: fact_match
SELECT sha256($salt || '|' || match_id) AS match_token, season, round_no, match_date,
       sha256($salt || '|' || home) AS home_token, sha256($salt || '|' || away) AS away_token,
       home_score, away_score,
       nullif(home_coach[1], '') || '***' AS home_coach_masked,
       nullif(away_coach[1], '') || '***' AS away_coach_masked
FROM fact_match
