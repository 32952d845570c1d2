-- uses: season_documents
WITH objects AS (
    SELECT season, entry, count(*) OVER (PARTITION BY season) AS season_matches
    FROM (SELECT season, unnest(entries) AS entry FROM season_documents WHERE season IS NOT NULL)
    WHERE json_type(entry) = 'OBJECT'
)
SELECT season, pair.key AS field,
       CASE coalesce(json_type(pair.value), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS matches, season_matches
FROM (SELECT *, unnest(map_entries(TRY_CAST(entry AS MAP(TEXT, JSON)))) AS pair FROM objects)
GROUP BY ALL
