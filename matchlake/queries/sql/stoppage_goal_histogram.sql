-- uses: timed_events
WITH goals AS (
    SELECT unnest([season, NULL]) AS season, added,
           ['0-15', '16-30', '31-45', '46-60', '61-75', '76-90', '90+']
               [if((minute_no, added) > (90, 0), 7, greatest((minute_no + 14) // 15, 1))] AS bucket
    FROM timed_events
    WHERE colour IS NULL AND minute_no IS NOT NULL
)
SELECT season, bucket, count(*) AS goals, count(*) FILTER (added > 0) AS added_time_goals,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY season) AS share_pct
FROM goals
GROUP BY season, bucket
