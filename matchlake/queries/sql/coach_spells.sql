-- uses: delivery_sides
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY club ORDER BY match_date, record_id, side) AS match_no,
           match_no - row_number() OVER (PARTITION BY club, coach
                                         ORDER BY match_date, record_id, side) AS island
    FROM delivery_sides
    WHERE match_date IS NOT NULL AND trim(club, ' ') <> '' AND trim(coach, ' ') <> ''
)
SELECT club, (row_number() OVER spells)::INT AS spell_no, coach,
       min(match_date) AS first_date, max(match_date) AS last_date,
       count(*) AS played, sum(points)::BIGINT AS points, avg(points) AS points_per_match,
       lag(avg(points)) OVER spells AS previous_points_per_match
FROM numbered
GROUP BY club, coach, island
WINDOW spells AS (PARTITION BY club ORDER BY min(match_no))
