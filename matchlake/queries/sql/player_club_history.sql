-- uses: player_events
SELECT player, club, row_number() OVER (PARTITION BY player ORDER BY min(n))::INT AS club_no,
       min(season) AS first_season, max(season) AS last_season,
       count(*) - count(colour) AS goals, count(colour) AS cards,
       row_number() OVER (PARTITION BY player ORDER BY max(n) DESC) = 1 AS is_latest
FROM (SELECT *, row_number() OVER (ORDER BY season, round_no, record_id, is_home DESC) AS n
      FROM player_events
      WHERE trim(club, ' ') <> '')
GROUP BY player, club
