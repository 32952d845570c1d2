-- uses: delivery_sides
SELECT record_id, match_id, competition, season, round_no, match_date, club, opponent, is_home,
       card.player AS player, colour, card.position AS position, card.number AS shirt_number,
       card.time AS minute_text
FROM (SELECT *, 'AMARELO' AS colour, unnest(bookings.yellow) AS card FROM delivery_sides
      UNION ALL
      SELECT *, 'VERMELHO', unnest(bookings.red) FROM delivery_sides)
WHERE trim(card.player, ' ') <> ''
