-- uses: deliveries
SELECT season, count(*) AS matches,
       coalesce(sum(home_score::BIGINT + away_score), 0)::BIGINT AS goals,
       max(ingested_at) AS last_ingested_at, season IN (2024, 2025) AS refreshed
FROM deliveries
WHERE refreshed OR ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY season
