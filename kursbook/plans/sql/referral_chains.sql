-- Origin of each taxpayer's referral chain, stopping at unknown referrers and at revisits.
WITH RECURSIVE walk(start_id, cur, nxt, hops, visited, cyclic, done) AS (
  SELECT taxpayer_id, taxpayer_id, referred_by, 0, [taxpayer_id], false, referred_by IS NULL
  FROM taxpayers
  UNION ALL
  SELECT w.start_id,
         CASE WHEN p.taxpayer_id IS NOT NULL AND NOT list_contains(w.visited, w.nxt) THEN p.taxpayer_id ELSE w.cur END,
         CASE WHEN p.taxpayer_id IS NOT NULL AND NOT list_contains(w.visited, w.nxt) THEN p.referred_by END,
         CASE WHEN p.taxpayer_id IS NOT NULL AND NOT list_contains(w.visited, w.nxt) THEN w.hops + 1 ELSE w.hops END,
         CASE WHEN p.taxpayer_id IS NOT NULL AND NOT list_contains(w.visited, w.nxt) THEN list_append(w.visited, p.taxpayer_id) ELSE w.visited END,
         p.taxpayer_id IS NOT NULL AND list_contains(w.visited, w.nxt),
         p.taxpayer_id IS NULL OR list_contains(w.visited, w.nxt) OR p.referred_by IS NULL
  FROM walk w LEFT JOIN taxpayers p ON p.taxpayer_id = w.nxt
  WHERE NOT w.done
)
SELECT start_id AS taxpayer_id, cur AS origin_id, CAST(hops AS INTEGER) AS hops, cyclic FROM walk WHERE done
