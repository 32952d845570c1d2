-- uses: delivery_sides
SELECT *, (20000 * points + 3 * played) // (6 * played) / 100 AS points_pct
FROM (SELECT season, club, coach, sum(points)::BIGINT AS points, count(*) AS played
      FROM delivery_sides
      WHERE trim(coach, ' ') <> ''
      GROUP BY ALL)
