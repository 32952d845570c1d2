-- uses: fact_goal
SELECT dense_rank() OVER (ORDER BY count(*) DESC)::INT AS rank, player, club,
       count(*) AS goals, count(DISTINCT match_id) AS matches_scored_in
FROM fact_goal
GROUP BY player, club
