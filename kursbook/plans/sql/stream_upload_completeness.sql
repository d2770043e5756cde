WITH announced AS (
  SELECT batch_id, taxpayer_id, source_file, row_count FROM upload_manifest
  QUALIFY row_number() OVER (PARTITION BY batch_id, taxpayer_id, source_file ORDER BY sent_at DESC NULLS LAST, upload_id DESC NULLS LAST) = 1
),
arrived AS (SELECT batch_id, taxpayer_id, source_file, count(*) AS n FROM income_book GROUP BY ALL),
books AS (
  SELECT coalesce(a.batch_id, r.batch_id) AS batch_id, coalesce(a.taxpayer_id, r.taxpayer_id) AS taxpayer_id,
         coalesce(a.source_file, r.source_file) AS source_file, a.row_count, coalesce(r.n, 0) AS n
  FROM announced a FULL JOIN arrived r
    ON a.batch_id IS NOT DISTINCT FROM r.batch_id AND a.taxpayer_id IS NOT DISTINCT FROM r.taxpayer_id AND a.source_file IS NOT DISTINCT FROM r.source_file
)
SELECT *, CASE WHEN row_count IS NULL THEN 'unannounced' WHEN n = row_count THEN 'complete' WHEN n = 0 THEN 'missing'
               WHEN n < row_count THEN 'short' ELSE 'excess' END AS state,
       bool_and(coalesce(n = row_count, false)) OVER (PARTITION BY batch_id) AS batch_complete
FROM books
