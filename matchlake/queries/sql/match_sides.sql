-- uses: delivery_sides
SELECT record_id, side, competition, season, round_no, club, opponent, coach, formation,
       goals_for, goals_against, points, won, drawn, lost
FROM delivery_sides
