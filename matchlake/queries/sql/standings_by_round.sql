-- uses: delivery_sides
WITH played AS (
    SELECT * FROM delivery_sides WHERE is_proper
), records AS (
    SELECT r.competition, r.season, r.round_no, club, sum(points)::BIGINT AS points,
           count(*) AS played, count(*) FILTER (won) AS wins,
           (sum(goals_for) - sum(goals_against))::BIGINT AS goal_diff,
           sum(goals_for)::BIGINT AS goals_for
    FROM (SELECT DISTINCT competition, season, round_no FROM played) r
    JOIN played p ON (p.competition, p.season) = (r.competition, r.season)
                 AND p.round_no <= r.round_no
    GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY competition, season, round_no
                  ORDER BY points DESC, wins DESC, goal_diff DESC, goals_for DESC)::INT AS rank
    FROM records
)
SELECT competition, season, round_no, club, rank,
       lag(rank) OVER (PARTITION BY competition, season, club ORDER BY round_no) AS previous_rank,
       points, played, wins, goal_diff, goals_for
FROM ranked
