-- uses: delivery_sides
WITH numbered AS (
    SELECT club, match_date, won, lost,
           row_number() OVER (PARTITION BY club ORDER BY match_date, record_id) AS n
    FROM delivery_sides
    WHERE is_proper AND match_date IS NOT NULL
), runs AS (
    SELECT club, n,
           n - max(if(won, 0, n)) OVER so_far AS wins,
           n - max(if(lost, n, 0)) OVER so_far AS unbeaten,
           n - max(if(won, n, 0)) OVER so_far AS winless
    FROM numbered
    WINDOW so_far AS (PARTITION BY club ORDER BY n)
), longest AS (
    SELECT club, count(*) AS played, max(wins) AS longest_wins, max(unbeaten) AS longest_unbeaten,
           max(winless) AS longest_winless, arg_max(unbeaten, n) AS current_unbeaten,
           first(n - unbeaten + 1 ORDER BY unbeaten DESC, n) FILTER (unbeaten > 0) AS n
    FROM runs
    GROUP BY club
)
SELECT longest.* EXCLUDE (n), match_date AS unbeaten_from
FROM longest LEFT JOIN numbered USING (club, n)
