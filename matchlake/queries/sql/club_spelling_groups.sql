-- uses: normalize_names
WITH RECURSIVE clubs AS (
    SELECT raw_name, normalized AS folded, occurrences
    FROM normalize_names
    WHERE kind = 'club' AND normalized <> ''
), links AS (
    SELECT a.raw_name, b.raw_name AS other
    FROM clubs a JOIN clubs b ON levenshtein(a.folded, b.folded)
                              <= if(least(length(a.folded), length(b.folded)) >= 8, 1, 0)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.raw_name, l.other FROM reached r JOIN links l ON l.raw_name = r.other
)
SELECT c.raw_name, c.folded,
       first(o.raw_name ORDER BY o.occurrences DESC, o.raw_name) AS standard_name,
       c.occurrences, count(*) AS spellings
FROM clubs c JOIN reached r ON r.raw_name = c.raw_name JOIN clubs o ON o.raw_name = r.other
GROUP BY c.raw_name, c.folded, c.occurrences
