-- Hourly call, failure and unfinished counts per procedure over the whole log.
SELECT date_trunc('hour', start_time) AS window_start, sp_name,
       count(*) AS calls, count(error_message) AS failed, count(*) FILTER (WHERE end_time IS NULL) AS unfinished
FROM proc_log
GROUP BY ALL
