-- References moved to the survivors of merge requests, then the retired taxpayers deleted.
WITH RECURSIVE m AS (
  SELECT target_id AS retired_id, arg_max(source_id, move_id) AS source_id, arg_max(operation, move_id) AS operation
  FROM object_moves
  WHERE operation IN (2, 3) AND target_id IS NOT NULL AND source_id IS NOT NULL
  GROUP BY target_id
), walk(retired_id, cur, hops, path, status) AS (
  SELECT retired_id, source_id, 1, [retired_id, source_id], CASE WHEN source_id = retired_id THEN 'self' END FROM m
  UNION ALL
  SELECT w.retired_id, m.source_id, w.hops + 1, list_append(w.path, m.source_id),
         CASE WHEN list_contains(w.path, m.source_id) THEN 'cycle' END
  FROM walk w JOIN m ON m.retired_id = w.cur
  WHERE w.status IS NULL
), final AS (
  SELECT * FROM walk w WHERE status IS NOT NULL OR NOT EXISTS (SELECT 1 FROM m WHERE m.retired_id = w.cur)
), resolved AS (
  SELECT retired_id, cur, hops,
         CASE WHEN status = 'self' THEN 'self'
              WHEN status = 'cycle' THEN 'cycle'
              WHEN retired_id NOT IN (SELECT taxpayer_id FROM taxpayers) OR cur NOT IN (SELECT taxpayer_id FROM taxpayers) THEN 'missing'
              ELSE 'ok' END AS status
  FROM final
), ok AS (
  SELECT r.retired_id, r.cur AS survivor_id FROM resolved r JOIN m USING (retired_id) WHERE r.status = 'ok' AND m.operation = 3
), moved AS (
SELECT 'accounts' AS table_name, 'taxpayer_id' AS column_name, a.account_id AS row_key, a.taxpayer_id AS old_id, ok.survivor_id AS new_id
FROM accounts a JOIN ok ON a.taxpayer_id = ok.retired_id
UNION ALL
SELECT 'income_book', 'taxpayer_id', b.entry_id, b.taxpayer_id, ok.survivor_id FROM income_book b JOIN ok ON b.taxpayer_id = ok.retired_id
UNION ALL
SELECT 'taxpayers', 'referred_by', t.taxpayer_id, t.referred_by, ok.survivor_id FROM taxpayers t JOIN ok ON t.referred_by = ok.retired_id
)
SELECT table_name, row_key, column_name, 'update' AS action, old_id, new_id FROM moved
UNION ALL
SELECT 'taxpayers', retired_id, NULL, 'delete', retired_id, NULL FROM ok
