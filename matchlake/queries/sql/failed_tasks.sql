SELECT stage, task_name, target_path, count(*) AS failures, min(log_time) AS failing_since,
       max(log_time) AS last_failure, last_success,
       first(execution_id ORDER BY log_time DESC, execution_id DESC) AS execution_id,
       first(message ORDER BY log_time DESC, execution_id DESC, message DESC) AS message
FROM (SELECT *, max(log_time) FILTER (status = 'SUCCESS')
                    OVER (PARTITION BY stage, task_name, target_path) AS last_success
      FROM (SELECT DISTINCT * FROM audit_log))
WHERE status = 'FAILED' AND coalesce(log_time >= last_success, true)
GROUP BY stage, task_name, target_path, last_success
