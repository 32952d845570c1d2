-- uses: landed_matches
SELECT source_file, competition, season, count(*) AS matches, count(DISTINCT round_no) AS rounds,
       if(ingested_at < TIMESTAMPTZ '2023-01-01 00:00:00+00', 1, 2) AS run_no
FROM landed_matches
GROUP BY ALL
