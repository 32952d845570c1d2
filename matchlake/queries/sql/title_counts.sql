-- uses: champions
SELECT club, count(*) AS titles FROM champions WHERE club IS NOT NULL GROUP BY club
