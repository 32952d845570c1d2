-- uses: fact_goal
SELECT competition, season, player, club, count(*) AS goals,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY competition, season, club)
           AS club_share_pct,
       dense_rank() OVER (PARTITION BY competition, season ORDER BY count(*) DESC)::INT AS rank
FROM fact_goal
GROUP BY competition, season, player, club
