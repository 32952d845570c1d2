-- uses: delivery_sides
SELECT club AS club_a, opponent AS club_b, count(*) AS played, count(*) FILTER (won) AS wins_a,
       count(*) FILTER (drawn) AS draws, count(*) FILTER (lost) AS wins_b,
       sum(goals_for)::BIGINT AS goals_a, sum(goals_against)::BIGINT AS goals_b,
       min(season) AS first_season, max(season) AS last_season,
       max(abs(goals_for::BIGINT - goals_against)) AS largest_margin
FROM delivery_sides
WHERE is_proper AND club < opponent
GROUP BY ALL
