-- uses: goal_minute_histogram
SELECT *, 100 * goals / sum(goals) OVER () AS share_pct FROM goal_minute_histogram
