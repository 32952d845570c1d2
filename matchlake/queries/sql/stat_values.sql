-- uses: delivery_sides
-- Every usable value of a named statistic, as text.
SELECT record_id, season, club, side, goals_for, entry.stat AS stat,
       regexp_extract(replace(if(is_home, entry.home, entry.away), '%', ''),
                      '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+))[\s\pZ]*$', 1) AS digits
FROM (SELECT *, unnest(stats) AS entry FROM delivery_sides)
WHERE trim(entry.stat, ' ') <> '' AND digits <> ''
