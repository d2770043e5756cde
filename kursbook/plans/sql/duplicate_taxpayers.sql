-- Tax numbers held by two or more taxpayers, and whether their names agree.
WITH t AS (
  SELECT taxpayer_id,
         CASE WHEN regexp_full_match(regexp_replace(tax_number, '[\s'']', '', 'g'), '[0-9]{12}')
              THEN regexp_replace(tax_number, '[\s'']', '', 'g') END AS norm,
         lower(trim(regexp_replace(nfc_normalize(full_name), '\s+', ' ', 'g'))) AS name
  FROM taxpayers
)
SELECT norm AS tax_number, list_sort(list(taxpayer_id)) AS taxpayer_ids,
       count(DISTINCT name) = 1 AND count(name) = count(*) AS same_name
FROM t WHERE norm IS NOT NULL
GROUP BY norm HAVING count(*) >= 2
