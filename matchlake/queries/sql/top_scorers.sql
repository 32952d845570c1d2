-- uses: scorer_ranking
SELECT row_number() OVER (ORDER BY goals DESC, player, club)::INT AS place, player, club, goals
FROM scorer_ranking
QUALIFY place <= 10
