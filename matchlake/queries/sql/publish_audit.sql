-- uses: audit_times
SELECT * EXCLUDE (times)
       REPLACE (times[1] AS start_time, times[2] AS end_time, times[3] AS log_time)
FROM audit_times
