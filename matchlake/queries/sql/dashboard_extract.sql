-- uses: season_goal_trend, top_scorers, title_counts, goal_minute_share, home_advantage
-- uses: latest_standings
SELECT 'goal_trend' AS panel, NULL AS scope, season::TEXT AS label, mean_goals AS value
FROM season_goal_trend
UNION ALL SELECT 'scorers', club, player, goals FROM top_scorers
UNION ALL SELECT 'titles', NULL, club, titles FROM title_counts
UNION ALL SELECT 'minutes', NULL, bucket, share_pct FROM goal_minute_share
UNION ALL SELECT 'sides', NULL, side, mean_points_pct FROM home_advantage
UNION ALL SELECT 'table', competition, club, points FROM latest_standings
