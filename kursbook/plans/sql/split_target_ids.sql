-- Integer ids among the kept items of comma-separated target lists.
WITH items AS (
  SELECT move_id, trim(u.item, ' ') AS item, u.pos
  FROM object_moves,
       LATERAL (SELECT unnest(string_split(target_list, ',')) AS item, generate_subscripts(string_split(target_list, ','), 1) AS pos) u
  WHERE target_list IS NOT NULL
), kept AS (
  SELECT move_id, CAST(row_number() OVER (PARTITION BY move_id ORDER BY pos) AS INTEGER) AS position, item
  FROM items WHERE item <> ''
)
SELECT move_id, position, CAST(item AS BIGINT) AS target_id
FROM kept WHERE regexp_full_match(item, '-?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
