-- Receipts of one taxpayer and batch equal in day and every amount.
SELECT batch_id, taxpayer_id, CAST(receipt_date AS DATE) AS receipt_day, income_usd,
       count(*) AS copies, list_sort(list(entry_id)) AS entry_ids
FROM income_book
WHERE receipt_date IS NOT NULL
GROUP BY batch_id, taxpayer_id, CAST(receipt_date AS DATE), income_usd, CAST(exchange_date AS DATE), exchange_value, exchange_rate
HAVING count(*) >= 2
