-- uses: season_documents
SELECT file_name,
       CASE WHEN NOT file_name GLOB '*-*.json' THEN 'IGNORED'
            WHEN season IS NULL THEN 'NO_SEASON'
            WHEN labelled IS NULL THEN 'BAD_JSON'
            WHEN len([l FOR l IN lists IF l.round_no IS NULL]) > 0 THEN 'BAD_ROUND'
            WHEN len([m FOR m IN entries IF json_type(m) = 'OBJECT']) < len(entries)
                THEN 'BAD_MATCH'
            ELSE 'OK' END AS status,
       season,
       if(status = 'OK', len(list_distinct([l.round_no FOR l IN lists])), NULL) AS rounds,
       if(status = 'OK', len(entries), NULL) AS matches,
       if(status = 'OK', len(labelled) - len(lists), NULL) AS skipped_labels
FROM season_documents
