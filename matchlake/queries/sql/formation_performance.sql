-- uses: delivery_sides
SELECT *, (20000 * points + 3 * played) // (6 * played) / 100 AS points_pct,
       100 * played / sum(played) OVER (PARTITION BY coach) AS usage_pct
FROM (SELECT coach, formation, count(*) AS played, count(*) FILTER (won) AS wins,
             count(*) FILTER (drawn) AS draws, count(*) FILTER (lost) AS losses,
             sum(points)::BIGINT AS points
      FROM delivery_sides
      WHERE trim(coach, ' ') <> '' AND trim(formation, ' ') <> ''
      GROUP BY ALL)
