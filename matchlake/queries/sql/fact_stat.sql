-- uses: deliveries
SELECT record_id, match_id, competition, season, round_no, match_date,
       entry.stat AS stat, entry.home AS home_value, entry.away AS away_value
FROM (SELECT *, unnest(stats) AS entry FROM deliveries)
WHERE trim(entry.stat, ' ') <> ''
