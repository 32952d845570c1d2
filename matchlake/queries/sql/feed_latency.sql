WITH leagues AS (
    SELECT competition, season, count(*) AS events, (sum(n) - count(*))::BIGINT AS copies,
           count(*) FILTER (delay IS NULL OR delay > 600) AS not_on_time,
           list_sort(list(delay) FILTER (delay IS NOT NULL)) AS sorted
    FROM (SELECT competition, season, event_id, count(*) AS n,
                 ceil((epoch_us(received_at) - epoch_us(event_time)) / 1000000)::BIGINT AS delay
          FROM match_events
          GROUP BY ALL)
    GROUP BY competition, season
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_delay,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_delay, sorted[-1] AS max_delay
FROM leagues
