-- The requested taxpayers and their direct children; referrals to them set to NULL.
WITH items AS (
  SELECT move_id, trim(u.item, ' ') AS item
  FROM object_moves,
       LATERAL (SELECT unnest(string_split(target_list, ',')) AS item) u
  WHERE target_list IS NOT NULL AND operation = 1
), targets AS (
  SELECT target_id AS id FROM object_moves WHERE operation = 1 AND target_id IS NOT NULL
  UNION
  SELECT CAST(item AS BIGINT) FROM items WHERE regexp_full_match(item, '-?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
), gone_tp AS (
  SELECT taxpayer_id AS k FROM taxpayers WHERE taxpayer_id IN (SELECT id FROM targets)
)
SELECT 'taxpayers' AS table_name, k AS row_key, 'delete' AS action FROM gone_tp
UNION ALL SELECT 'accounts', account_id, 'delete' FROM accounts WHERE taxpayer_id IN (SELECT id FROM targets)
UNION ALL SELECT 'income_book', entry_id, 'delete' FROM income_book WHERE taxpayer_id IN (SELECT id FROM targets)
UNION ALL
SELECT 'taxpayers', taxpayer_id, 'set_null' FROM taxpayers
WHERE referred_by IN (SELECT id FROM targets) AND taxpayer_id NOT IN (SELECT k FROM gone_tp)
