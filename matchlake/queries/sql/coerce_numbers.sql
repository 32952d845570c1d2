WITH entries AS (
    SELECT record_id, generate_subscripts(stats, 1)::INT AS entry_no, unnest(stats) AS entry
    FROM raw_matches
), numbers AS (
    SELECT *,
           [TRY_CAST(regexp_extract(t, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
            FOR t IN [entry.home, entry.away]] AS whole,
           [TRY_CAST(regexp_extract(replace(replace(t, '%', ''), ',', '.'),
                '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)
            FOR t IN [entry.home, entry.away]] AS lenient
    FROM entries
)
SELECT record_id, entry_no, entry.stat AS stat, whole[1] AS home_int, whole[2] AS away_int,
       if(isfinite(lenient[1]), lenient[1], NULL) AS home_number,
       if(isfinite(lenient[2]), lenient[2], NULL) AS away_number
FROM numbers
