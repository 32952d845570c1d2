-- uses: name_fields as names, folded_names
SELECT kind, raw_name, folded AS normalized, count(*) AS occurrences
FROM names JOIN folded_names USING (raw_name)
GROUP BY ALL
