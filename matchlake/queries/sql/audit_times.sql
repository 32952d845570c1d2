-- The audit log with its start, end and log time as a list of timestamps.
SELECT *,
       [TRY_CAST(regexp_extract(t, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                 || '+00' AS TIMESTAMPTZ) FOR t IN [start_time, end_time, log_time]] AS times
FROM audit_log
