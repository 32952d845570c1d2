WITH split AS (
    SELECT record_id, regexp_extract(
        date_text, '^[\s\pZ]*(\d\d?)/(\d\d?)/(\d{4}|\d\d)[\s\pZ]*$', ['d', 'm', 'y']) AS dmy
    FROM raw_matches
), texts AS (
    SELECT record_id, dmy.y AS y, nullif(dmy.y, '0000') || '-' || dmy.m || '-' || dmy.d AS ymd
    FROM split
)
SELECT record_id,
       TRY_CAST(if(length(y) = 4, '', if(y >= '69', '19', '20')) || ymd AS DATE)::TEXT AS iso_date,
       TRY_CAST(if(length(y) = 4, '', '20') || ymd AS DATE)::TEXT AS iso_date_hinted
FROM texts
