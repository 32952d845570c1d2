-- uses: delivery_sides
WITH clubs AS (
    SELECT competition, season, club, count(*) AS played,
           coalesce(sum(len([c FOR c IN bookings.yellow IF trim(c.player, ' ') <> ''])), 0)::BIGINT
               AS yellow_cards,
           coalesce(sum(len([c FOR c IN bookings.red IF trim(c.player, ' ') <> ''])), 0)::BIGINT
               AS red_cards
    FROM delivery_sides
    GROUP BY competition, season, club
)
SELECT *, (yellow_cards + red_cards) / played AS cards_per_match,
       dense_rank() OVER (league ORDER BY yellow_cards + red_cards DESC, red_cards DESC)::INT
           AS most_carded_rank,
       dense_rank() OVER (league ORDER BY yellow_cards + red_cards, red_cards)::INT
           AS fair_play_rank
FROM clubs
WINDOW league AS (PARTITION BY competition, season)
