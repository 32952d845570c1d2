-- uses: home_away_performance
SELECT side, avg(points_pct) AS mean_points_pct, count(*) AS club_seasons
FROM home_away_performance
GROUP BY side
