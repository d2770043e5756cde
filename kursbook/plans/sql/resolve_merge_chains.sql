-- Final survivor of every retired id, following chains of move requests.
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
)
SELECT retired_id, CASE WHEN status = 'ok' THEN cur END AS survivor_id, CAST(hops AS INTEGER) AS hops, status FROM resolved
