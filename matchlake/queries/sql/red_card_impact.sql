-- uses: timed_events
WITH sendings_off AS (
    SELECT record_id, season, bool_and(is_home) AS is_home, min([minute_no, added]) AS clock
    FROM timed_events
    WHERE colour = 'VERMELHO' AND minute_no IS NOT NULL
    GROUP BY record_id, season
    HAVING count(DISTINCT is_home) = 1
), goals AS (
    SELECT r.*, g.is_home = r.is_home AS own, [g.minute_no, g.added] > r.clock AS later
    FROM sendings_off r
    LEFT JOIN timed_events g
           ON g.record_id = r.record_id AND g.colour IS NULL AND g.minute_no IS NOT NULL
)
SELECT season, if(is_home, 'MANDANTE', 'VISITANTE') AS side, matches, mean_red_minute,
       count(*) FILTER (own AND NOT later) AS scored_before,
       count(*) FILTER (NOT own AND NOT later) AS conceded_before,
       count(*) FILTER (own AND later) AS scored_after,
       count(*) FILTER (NOT own AND later) AS conceded_after
FROM goals
JOIN (SELECT season, is_home, count(*) AS matches, avg(clock[1]) AS mean_red_minute
      FROM sendings_off GROUP BY ALL) USING (season, is_home)
GROUP BY ALL
