-- Ledger amounts as plain decimal text without trailing fractional zeros.
SELECT entry_id,
       regexp_replace(regexp_replace(CAST(income_usd AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS income_text,
       regexp_replace(regexp_replace(CAST(exchange_value AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS exchange_value_text
FROM income_book
