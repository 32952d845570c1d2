-- uses: delivery_sides
SELECT record_id, match_id, competition, season, round_no, match_date, club, opponent, is_home,
       scorer.player AS player, unnest(scorer.gols) AS minute_text
FROM (SELECT *, unnest(scorers) AS scorer FROM delivery_sides)
WHERE trim(scorer.player, ' ') <> ''
