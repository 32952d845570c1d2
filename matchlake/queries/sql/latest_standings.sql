-- uses: standings
SELECT competition, season,
       row_number() OVER (PARTITION BY competition ORDER BY rank, club)::INT AS place,
       rank, club, points, played, wins, draws, losses, goal_diff, points_pct
FROM (SELECT * FROM standings QUALIFY season = max(season) OVER (PARTITION BY competition))
QUALIFY place <= 10
