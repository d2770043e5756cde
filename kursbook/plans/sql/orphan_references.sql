-- References to taxpayers or accounts that do not exist.
SELECT 'income_book' AS table_name, 'taxpayer_id' AS column_name, taxpayer_id AS missing_id, count(*) AS rows
FROM income_book WHERE taxpayer_id IS NOT NULL AND taxpayer_id NOT IN (SELECT taxpayer_id FROM taxpayers WHERE taxpayer_id IS NOT NULL)
GROUP BY taxpayer_id
UNION ALL
SELECT 'accounts', 'taxpayer_id', taxpayer_id, count(*)
FROM accounts WHERE taxpayer_id IS NOT NULL AND taxpayer_id NOT IN (SELECT taxpayer_id FROM taxpayers WHERE taxpayer_id IS NOT NULL)
GROUP BY taxpayer_id
UNION ALL
SELECT 'taxpayers', 'referred_by', referred_by, count(*)
FROM taxpayers WHERE referred_by IS NOT NULL AND referred_by NOT IN (SELECT taxpayer_id FROM taxpayers WHERE taxpayer_id IS NOT NULL)
GROUP BY referred_by
UNION ALL
SELECT 'income_book', 'account_id', account_id, count(*)
FROM income_book WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY account_id
