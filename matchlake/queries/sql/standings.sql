-- uses: delivery_sides
WITH records AS (
    SELECT competition, season, club, sum(points)::BIGINT AS points, count(*) AS played,
           count(*) FILTER (won) AS wins, count(*) FILTER (drawn) AS draws,
           count(*) FILTER (lost) AS losses,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
    FROM delivery_sides
    GROUP BY ALL
)
SELECT competition, season,
       dense_rank() OVER (PARTITION BY competition, season ORDER BY points DESC, wins DESC,
                          goals_for - goals_against DESC, goals_for DESC)::INT AS rank,
       club, points, played, wins, draws, losses, goals_for, goals_against,
       goals_for - goals_against AS goal_diff,
       (20000 * points + 3 * played) // (6 * played) / 100 AS points_pct
FROM records
