-- uses: layer_row_counts
SELECT layer || '_' || table_name AS table_name,
       if(layer IN ('bronze', 'silver'), 'PUBLISHED', 'SKIPPED') AS status,
       if(status = 'PUBLISHED', row_count, NULL) AS row_count
FROM layer_row_counts
