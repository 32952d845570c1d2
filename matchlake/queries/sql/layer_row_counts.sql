-- uses: silver_build, gold_build
SELECT 'bronze' AS layer, 'matches' AS table_name, count(*) AS row_count FROM raw_matches
UNION ALL SELECT 'silver', table_name, row_count FROM silver_build
UNION ALL SELECT 'gold', table_name, row_count FROM gold_build
UNION ALL SELECT 'security', 'protected_players', count(*) FROM dim_player
UNION ALL SELECT 'security', 'protected_matches', count(*) FROM fact_match
