-- uses: deliveries, name_fields as names, folded_names
SELECT competition, season, round_no, h.folded AS home, a.folded AS away, record_id,
       home_score, away_score, ingested_at, count(*) OVER same_match AS deliveries
FROM deliveries d
LEFT JOIN folded_names h ON h.raw_name = d.home
LEFT JOIN folded_names a ON a.raw_name = d.away
WINDOW same_match AS (PARTITION BY competition, season, round_no, h.folded, a.folded)
QUALIFY row_number() OVER (same_match ORDER BY ingested_at DESC, record_id DESC) = 1
