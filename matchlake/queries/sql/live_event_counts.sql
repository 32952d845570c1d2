-- uses: unique_events
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, competition, event_type,
       count(*) AS events, max(event_time) AS last_event_time
FROM unique_events
WHERE on_time
GROUP BY ALL
