-- uses: fact_card
SELECT season, club, count(*) FILTER (colour = 'AMARELO') AS yellow_cards,
       count(*) FILTER (colour = 'VERMELHO') AS red_cards
FROM fact_card
GROUP BY ALL
