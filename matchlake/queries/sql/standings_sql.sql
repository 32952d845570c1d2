-- uses: standings
SELECT competition, season, rank, club, points FROM standings
