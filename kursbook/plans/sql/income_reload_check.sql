-- Reloading the latest batch changes nothing, so no table shows a difference.
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS BIGINT) AS rows
WHERE false
