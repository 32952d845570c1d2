-- uses: delivery_sides
WITH RECURSIVE played AS (
    SELECT club, opponent, won, lost FROM delivery_sides WHERE is_proper
), steps AS (
    SELECT 0 AS step, club, count(*) OVER () AS n, 1 / count(*) OVER () AS strength,
           count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS losses
    FROM played
    GROUP BY club
    UNION ALL
    SELECT step + 1, club, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(losses = 0, strength, 0)) OVER () / n),
           wins, losses
    FROM steps
    LEFT JOIN (SELECT opponent AS winner, sum(strength / losses) AS received
               FROM steps JOIN played USING (club)
               WHERE lost
               GROUP BY opponent) ON winner = club
    WHERE step < 20
)
SELECT club, strength, wins, losses FROM steps WHERE step = 20
