-- uses: deliveries, dedup_matches
WITH originals AS (
    SELECT d.* REPLACE (h.folded AS home, a.folded AS away)
    FROM deliveries d
    LEFT JOIN folded_names h ON h.raw_name = d.home
    LEFT JOIN folded_names a ON a.raw_name = d.away
    QUALIFY row_number() OVER (PARTITION BY competition, season, round_no, h.folded, a.folded
                               ORDER BY ingested_at, record_id) = 1
)
SELECT l.competition, l.season, l.round_no, l.home, l.away,
       f.home_score AS first_home_score, f.away_score AS first_away_score,
       l.home_score AS last_home_score, l.away_score AS last_away_score,
       CASE WHEN f.home_score IS NULL OR f.away_score IS NULL
                THEN if(l.home_score IS NULL OR l.away_score IS NULL, NULL, 'SCORE_ADDED')
            WHEN l.home_score IS NULL OR l.away_score IS NULL THEN 'SCORE_WITHDRAWN'
            WHEN (f.home_score > f.away_score) <> (l.home_score > l.away_score)
              OR (f.home_score < f.away_score) <> (l.home_score < l.away_score)
                THEN 'RESULT_CHANGED'
            WHEN f.home_score <> l.home_score OR f.away_score <> l.away_score THEN 'GOALS_CHANGED'
       END AS effect,
       f.ingested_at AS first_ingested_at, l.ingested_at AS last_ingested_at
FROM dedup_matches l JOIN originals f
  ON f.competition = l.competition AND f.season = l.season AND f.round_no = l.round_no
 AND f.home IS NOT DISTINCT FROM l.home AND f.away IS NOT DISTINCT FROM l.away
WHERE effect IS NOT NULL
