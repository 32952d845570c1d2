-- uses: timed_events, delivery_sides
WITH running AS (
    SELECT s.record_id, s.is_home, s.season, s.club, goals_for, goals_against, won, drawn, points,
           minute_no, g.is_home = s.is_home AS own,
           sum(if(g.is_home = s.is_home, -1, 1)) OVER (
               PARTITION BY s.record_id, s.is_home ORDER BY minute_no, added) AS behind
    FROM delivery_sides s
    JOIN timed_events g ON g.record_id = s.record_id AND g.colour IS NULL
), trailed AS (
    SELECT season, club, won, drawn, points, max(behind) AS deficit
    FROM running
    GROUP BY record_id, is_home, season, club, goals_for, goals_against, won, drawn, points
    HAVING count(*) FILTER (own) = goals_for AND count(*) FILTER (NOT own) = goals_against
       AND count(minute_no) = count(*) AND deficit > 0
)
SELECT season, club, count(*) AS trailed, count(*) FILTER (won) AS comeback_wins,
       count(*) FILTER (drawn) AS comeback_draws, sum(points)::BIGINT AS points_recovered,
       max(if(won, deficit, 0))::BIGINT AS largest_deficit
FROM trailed
GROUP BY season, club
