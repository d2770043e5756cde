-- Kept items of comma-separated target lists, numbered in text order.
WITH items AS (
  SELECT move_id, trim(u.item, ' ') AS item, u.pos
  FROM object_moves,
       LATERAL (SELECT unnest(string_split(target_list, ',')) AS item, generate_subscripts(string_split(target_list, ','), 1) AS pos) u
  WHERE target_list IS NOT NULL
)
SELECT move_id, CAST(row_number() OVER (PARTITION BY move_id ORDER BY pos) AS INTEGER) AS position, item
FROM items WHERE item <> ''
