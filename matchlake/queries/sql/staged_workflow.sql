-- uses: landed_matches as raw_matches, layer_row_counts
SELECT layer || '_' || table_name AS table_name, row_count,
       if(layer = 'security', NULL, 'OK') AS health
FROM layer_row_counts
UNION ALL SELECT 'run_audit', 4, NULL
