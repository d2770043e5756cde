-- The batch table with the batch opened at 2025-10-15 06:00:00 appended.
SELECT batch_id, date_id, created_at FROM batches
UNION ALL
SELECT coalesce(max(batch_id), 0) + 1, 20251015, TIMESTAMP '2025-10-15 06:00:00' FROM batches
