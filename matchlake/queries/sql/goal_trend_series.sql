-- uses: season_goal_trend
SELECT season, mean_goals FROM season_goal_trend
