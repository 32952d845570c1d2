-- uses: delivery_sides
SELECT record_id, club, match_date, count(*) OVER recent AS form_matches,
       coalesce(sum(points) OVER recent, 0)::BIGINT AS form_points,
       coalesce(sum(goals_for) OVER recent, 0)::BIGINT AS form_goals_for,
       coalesce(sum(goals_against) OVER recent, 0)::BIGINT AS form_goals_against,
       (match_date - max(match_date) OVER recent)::INT AS rest_days
FROM delivery_sides
WHERE is_proper AND match_date IS NOT NULL
WINDOW recent AS (PARTITION BY club ORDER BY match_date, record_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
