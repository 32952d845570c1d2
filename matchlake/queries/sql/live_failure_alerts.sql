SELECT execution_id, task_name, count(*) FILTER (failed) AS failures,
       min(log_time) FILTER (failed) AS first_failure,
       max(log_time) FILTER (failed) AS last_failure,
       min(string_split(message, ':')[1]) FILTER (failed) AS error_type,
       coalesce(max(log_time) FILTER (status = 'SUCCESS') > last_failure, false) AS resolved
FROM (SELECT DISTINCT *, status = 'FAILED' AS failed FROM audit_log)
GROUP BY execution_id, task_name
HAVING failures > 0
