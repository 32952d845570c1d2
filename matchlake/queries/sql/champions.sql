-- uses: standings
SELECT competition, season, club, points, played FROM standings WHERE rank = 1
