-- uses: csv_matches_ingest
SELECT unnest([home, away]) AS raw_name FROM csv_matches_ingest
UNION SELECT unnest([clubs.home, clubs.away]) FROM raw_matches
