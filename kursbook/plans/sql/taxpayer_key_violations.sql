-- Taxpayers breaking the tax-number rules: missing, malformed, or shared with another taxpayer.
WITH t AS (
  SELECT taxpayer_id, tax_number,
         CASE WHEN regexp_full_match(regexp_replace(tax_number, '[\s'']', '', 'g'), '[0-9]{12}')
              THEN regexp_replace(tax_number, '[\s'']', '', 'g') END AS norm
  FROM taxpayers
)
SELECT taxpayer_id, 'missing_tax_number' AS rule FROM t WHERE tax_number IS NULL
UNION
SELECT taxpayer_id, 'bad_tax_number' FROM t WHERE tax_number IS NOT NULL AND norm IS NULL
UNION
SELECT taxpayer_id, 'duplicate_tax_number' FROM t
WHERE norm IN (SELECT norm FROM t WHERE norm IS NOT NULL GROUP BY norm HAVING count(DISTINCT taxpayer_id) > 1)
