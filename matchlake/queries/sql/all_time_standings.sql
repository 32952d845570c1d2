-- uses: standings
SELECT competition, club, season, points, played,
       (sum(points) OVER so_far)::BIGINT AS running_points,
       (sum(played) OVER so_far)::BIGINT AS running_played,
       count(*) OVER so_far AS seasons_so_far,
       dense_rank() OVER (PARTITION BY competition ORDER BY all_points DESC)::INT AS all_time_rank
FROM (SELECT *, sum(points) OVER (PARTITION BY competition, club) AS all_points FROM standings)
WINDOW so_far AS (PARTITION BY competition, club ORDER BY season)
