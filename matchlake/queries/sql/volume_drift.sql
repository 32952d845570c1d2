SELECT task_name, target_path, log_time, execution_id, records_processed,
       lag(records_processed) OVER (PARTITION BY task_name, target_path
           ORDER BY log_time, execution_id, records_processed) AS previous_records,
       records_processed / nullif(previous_records, 0) AS ratio
FROM (SELECT DISTINCT * FROM audit_log)
WHERE status = 'SUCCESS' AND records_processed IS NOT NULL AND target_path IS NOT NULL
QUALIFY 10 * abs(records_processed - previous_records::HUGEINT) > 3 * previous_records::HUGEINT
