SELECT DISTINCT * REPLACE (lower(event_type) AS event_type),
       epoch_us(received_at) - epoch_us(event_time) <= 600000000 AS on_time
FROM match_events
