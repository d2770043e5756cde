-- Defect counts of uploaded ledger rows per batch.
SELECT batch_id,
       count(*) AS rows,
       count(*) FILTER (WHERE receipt_date IS NULL) AS null_receipt,
       count(*) FILTER (WHERE NOT (CAST(receipt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2025-12-31')) AS outside_calendar,
       count(*) FILTER (WHERE receipt_date <> CAST(CAST(receipt_date AS DATE) AS TIMESTAMP)) AS receipt_with_time,
       count(*) FILTER (WHERE income_usd IS NULL) AS null_income,
       count(*) FILTER (WHERE income_usd <= 0) AS non_positive_income,
       count(*) FILTER (WHERE CAST(exchange_date AS DATE) < CAST(receipt_date AS DATE)) AS sale_before_receipt,
       count(*) FILTER (WHERE exchange_value > income_usd) AS sale_above_income,
       count(*) FILTER (WHERE exchange_date IS NOT NULL AND exchange_value IS NULL) AS sale_without_value,
       count(*) FILTER (WHERE exchange_date IS NULL AND exchange_value IS NOT NULL) AS value_without_sale,
       count(*) FILTER (WHERE account_id IS NULL) AS null_account
FROM income_book
GROUP BY batch_id
