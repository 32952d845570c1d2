-- uses: audit_times
WITH months AS (
    SELECT stage, task_name, (start_time[:7] || '-01')::DATE AS month_start, count(*) AS runs,
           count(*) FILTER (status = 'FAILED') AS failures,
           list_sort(list((epoch_us(times[2]) - epoch_us(times[1])) / 1000000)
                     FILTER (status = 'SUCCESS' AND times[2] >= times[1])) AS sorted
    FROM (SELECT DISTINCT * FROM audit_times WHERE times[1] IS NOT NULL)
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), coalesce(len(sorted), 0) AS timed_runs,
       sorted[(timed_runs + 1) // 2] AS median_seconds,
       sorted[(95 * timed_runs + 99) // 100] AS p95_seconds, sorted[timed_runs] AS max_seconds
FROM months
