-- Size, date range and USD total of each taxpayer's book in the latest upload.
SELECT b.taxpayer_id,
       count(*) AS rows,
       min(CAST(b.receipt_date AS DATE)) AS first_receipt,
       max(CAST(b.receipt_date AS DATE)) AS last_receipt,
       CAST(sum(b.income_usd) AS DECIMAL(38,4)) AS income_usd,
       count(b.exchange_date) AS sales,
       count(DISTINCT b.source_file) AS files,
       any_value(lower(trim(t.status))) AS status
FROM income_book b
LEFT JOIN taxpayers t ON t.taxpayer_id = b.taxpayer_id
WHERE b.batch_id = 6
GROUP BY b.taxpayer_id
