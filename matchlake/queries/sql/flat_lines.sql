-- The well-formed lines of the flat files, split into fields.
WITH split AS (
    SELECT *, regexp_extract(file_name, '^(.*)-(\d{4})-(\w+)\.csv$', ['c', 's', 'kind']) AS name,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw
    FROM csv_lines
    WHERE line_no > 1
)
SELECT file_name, line_no, name.c AS competition, TRY_CAST(name.s AS BIGINT) AS season,
       name.kind AS kind, line,
       [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
FROM split
WHERE array_to_string(raw, ',') = line
  AND len(raw) = MAP {'matches': 9, 'goals': 5, 'cards': 8, 'stats': 9}[name.kind]
  AND regexp_full_match(fields[1], '\d{1,18}') AND regexp_full_match(fields[2], '\d{1,18}')
