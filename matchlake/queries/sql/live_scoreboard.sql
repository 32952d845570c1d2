-- uses: unique_events
SELECT fixture_id, count(*) AS events,
       count(*) FILTER (event_type = 'goal' AND side = 'home') AS home_goals,
       count(*) FILTER (event_type = 'goal' AND side = 'away') AS away_goals,
       count(*) FILTER (event_type = 'yellow') AS yellow_cards,
       count(*) FILTER (event_type = 'red') AS red_cards,
       count(*) FILTER (event_type = 'full_time') > 0 AS finished,
       max(event_time) AS last_event_time,
       first(event_type ORDER BY event_time DESC, event_id DESC) FILTER (event_time IS NOT NULL)
           AS last_event_type
FROM unique_events
GROUP BY fixture_id
