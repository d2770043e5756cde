-- Call count, failures and duration statistics per procedure.
SELECT sp_name,
       count(*) AS calls,
       count(error_message) AS failed,
       count(*) FILTER (WHERE end_time IS NULL) AS unfinished,
       sum(duration) AS total_ms,
       max(duration) AS max_ms,
       avg(duration) AS avg_ms,
       sum(row_count) AS rows
FROM proc_log
GROUP BY sp_name
