-- Depth, top call and path of every logged call, following parent links.
WITH RECURSIVE walk(start_id, cur, parent, hops, visited, labels, broken, cyclic, done) AS (
  SELECT log_id, log_id, parent_id, 0, [log_id], [sp_name], false, false, parent_id IS NULL
  FROM proc_log
  UNION ALL
  SELECT w.start_id,
         CASE WHEN p.log_id IS NOT NULL AND NOT list_contains(w.visited, w.parent) THEN p.log_id ELSE w.cur END,
         CASE WHEN p.log_id IS NOT NULL AND NOT list_contains(w.visited, w.parent) THEN p.parent_id END,
         CASE WHEN p.log_id IS NOT NULL AND NOT list_contains(w.visited, w.parent) THEN w.hops + 1 ELSE w.hops END,
         CASE WHEN p.log_id IS NOT NULL AND NOT list_contains(w.visited, w.parent) THEN list_append(w.visited, p.log_id) ELSE w.visited END,
         CASE WHEN p.log_id IS NOT NULL AND NOT list_contains(w.visited, w.parent) THEN list_prepend(p.sp_name, w.labels) ELSE w.labels END,
         p.log_id IS NULL,
         p.log_id IS NOT NULL AND list_contains(w.visited, w.parent),
         p.log_id IS NULL OR list_contains(w.visited, w.parent) OR p.parent_id IS NULL
  FROM walk w LEFT JOIN proc_log p ON p.log_id = w.parent
  WHERE NOT w.done
)
SELECT start_id AS log_id, CAST(hops AS INTEGER) AS depth, cur AS top_id,
       array_to_string(list_filter(labels, lambda x: x IS NOT NULL), ' > ') AS path, broken
FROM walk WHERE done
