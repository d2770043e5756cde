-- Failed or unfinished calls with the root call they ran under.
SELECT c.log_id, c.sp_name, c.start_time,
       CASE WHEN c.error_message IS NOT NULL THEN 'failed' ELSE 'unfinished' END AS state,
       c.error_message, c.main_id AS root_id, r.sp_name AS root_name, c.sys_host_name AS host
FROM proc_log c
LEFT JOIN proc_log r ON r.log_id = c.main_id
WHERE c.error_message IS NOT NULL OR c.end_time IS NULL
