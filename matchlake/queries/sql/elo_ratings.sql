-- uses: delivery_sides
WITH RECURSIVE played AS (
    SELECT competition, season, club, opponent, if(is_home, 60, -60) AS bonus,
           won::INT + drawn::INT / 2 AS outcome,
           dense_rank() OVER (PARTITION BY competition ORDER BY season, round_no) AS step
    FROM delivery_sides
    WHERE is_proper
), ratings AS (
    SELECT competition, club, 0::BIGINT AS step, max(step) AS last_step, 1500::DOUBLE AS rating
    FROM played
    GROUP BY competition, club
    UNION ALL
    SELECT r.competition, r.club, r.step + 1, r.last_step, r.rating + 20 * coalesce(
               avg(outcome - 1 / (1 + pow(10, (o.rating - r.rating - bonus) / 400))), 0)
    FROM ratings r
    LEFT JOIN played p ON p.competition = r.competition AND p.club = r.club AND p.step = r.step + 1
    LEFT JOIN ratings o ON o.competition = r.competition AND o.club = p.opponent
    WHERE r.step < r.last_step
    GROUP BY r.competition, r.club, r.step, r.last_step, r.rating
)
SELECT competition, season, club, rating, matches AS played
FROM (SELECT competition, season, club, max(step) AS step, count(*) AS matches
      FROM played
      GROUP BY competition, season, club)
JOIN ratings USING (competition, club, step)
