-- uses: deliveries, feed_objects
WITH versions AS (
    SELECT competition, season, round_no, home, away, home_score, away_score,
           false AS from_feed, record_id AS source_id, ingested_at AS as_of
    FROM deliveries
    UNION ALL
    SELECT competition, season, round_no, m ->> '$.clubs.home', m ->> '$.clubs.away',
           TRY_CAST(regexp_extract(m ->> '$.goals.home', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT),
           TRY_CAST(regexp_extract(m ->> '$.goals.away', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS INT),
           true, line_id, landed_at
    FROM feed_objects
    WHERE json_type(m, '$.clubs.home') = 'VARCHAR' AND json_type(m, '$.clubs.away') = 'VARCHAR'
)
SELECT competition, season, round_no, home, away, home_score, away_score,
       CASE WHEN bool_and(from_feed) OVER same_match THEN 'INSERTED'
            WHEN from_feed THEN 'UPDATED'
            ELSE 'KEPT' END AS action,
       source_id, as_of
FROM versions
WINDOW same_match AS (PARTITION BY competition, season, round_no, home, away)
QUALIFY row_number() OVER (same_match ORDER BY as_of DESC, from_feed DESC, source_id DESC) = 1
