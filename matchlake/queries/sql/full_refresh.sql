-- uses: landed_matches as raw_matches, layer_row_counts
SELECT list_position(['bronze', 'silver', 'gold'], layer) AS seq, upper(layer) AS stage,
       'SUCCESS' AS status, sum(row_count)::BIGINT AS records_processed
FROM layer_row_counts
WHERE layer <> 'security'
GROUP BY layer
