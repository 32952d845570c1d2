-- uses: audit_times
SELECT execution_id, count(DISTINCT task_name) AS tasks, count(*) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures,
       CASE WHEN count(DISTINCT task_name) FILTER (status = 'SUCCESS') < tasks THEN 'FAILED'
            WHEN failures > 0 THEN 'RECOVERED'
            ELSE 'SUCCESS' END AS outcome,
       (sum(records_processed) FILTER (status = 'SUCCESS'))::BIGINT AS records_processed,
       min(times[1]) AS started, max(times[2]) AS ended,
       (epoch_us(ended) - epoch_us(started)) / 1000000 AS seconds
FROM (SELECT DISTINCT * FROM audit_times)
GROUP BY execution_id
