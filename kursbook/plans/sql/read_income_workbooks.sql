-- The ledger values behind each workbook row, skipping rows blank in all five cells.
SELECT source_file, sheet_row, receipt_date, income_usd, exchange_date, exchange_value, exchange_rate
FROM income_book
WHERE NOT (receipt_date IS NULL AND income_usd IS NULL AND exchange_date IS NULL AND exchange_value IS NULL AND exchange_rate IS NULL)
