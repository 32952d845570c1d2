SELECT rank() OVER (ORDER BY start_time DESC) AS place, execution_id, stage, task_name, status,
       records_processed, start_time, end_time, message
FROM audit_log
