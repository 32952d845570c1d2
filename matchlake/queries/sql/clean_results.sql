-- uses: dedup_matches
SELECT * FROM dedup_matches
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  AND home <> '' AND away <> '' AND home <> away
