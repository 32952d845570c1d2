-- uses: unique_events
SELECT r.event_id AS red_event_id, g.event_id AS goal_event_id, fixture_id,
       (epoch_us(g.event_time) - epoch_us(r.event_time)) / 1000000 AS seconds_after,
       if(r.side IN ('home', 'away') AND g.side IN ('home', 'away'), r.side <> g.side, NULL)
           AS by_opponent
FROM unique_events r JOIN unique_events g USING (fixture_id)
WHERE r.on_time AND g.on_time AND r.event_type = 'red' AND g.event_type = 'goal'
  AND seconds_after > 0 AND seconds_after <= 900
