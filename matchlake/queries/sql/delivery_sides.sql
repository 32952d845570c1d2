-- uses: deliveries
-- Each delivery from both sides, with that side's lists and result.
WITH both_sides AS (
    SELECT * EXCLUDE (coach, formation), true AS is_home, 'MANDANTE' AS side,
           home AS club, away AS opponent, coach.home AS coach, formation.home AS formation,
           home_score AS goals_for, away_score AS goals_against,
           goals_player.home AS scorers, cards.home AS bookings
    FROM deliveries
    UNION ALL
    SELECT * EXCLUDE (coach, formation), false, 'VISITANTE',
           away, home, coach.away, formation.away,
           away_score, home_score,
           goals_player.away, cards.away
    FROM deliveries
)
SELECT *,
       coalesce(goals_for > goals_against, false) AS won,
       coalesce(goals_for = goals_against, false) AS drawn,
       coalesce(goals_for < goals_against, false) AS lost,
       3 * won::INT + drawn::INT AS points,
       (won OR drawn OR lost) AND trim(home, ' ') <> '' AND trim(away, ' ') <> '' AND home <> away
           AS is_proper
FROM both_sides
