-- uses: unique_events, live_scoreboard
SELECT fixture_id, competition, season, round_no, home, away,
       home_goals AS home_score, away_goals AS away_score
FROM unique_events JOIN live_scoreboard USING (fixture_id)
WHERE event_type = 'full_time'
QUALIFY event_id = min(event_id) OVER (PARTITION BY fixture_id)
