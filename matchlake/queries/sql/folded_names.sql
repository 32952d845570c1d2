-- The folded form of each raw_name in a table called names. DuckDB has no NFKD, so this covers
-- accents and only the compatibility characters listed here.
SELECT raw_name,
       CASE WHEN NOT regexp_full_match(raw_name, '[\s\pZ]*(|-|nan|None|null)[\s\pZ]*') THEN
           upper(trim(regexp_replace(regexp_replace(
               strip_accents(translate(replace(raw_name, 'ﬁ', 'fi'), 'ºª𝓐' || chr(160), 'oaA ')),
               '[^\x00-\x7f]', '', 'g'), '\s+', ' ', 'g')))
       END AS folded
FROM (SELECT DISTINCT raw_name FROM names)
