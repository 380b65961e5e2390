-- Every version of a product's catalogue row and the interval in which it was valid.
WITH changes AS (
  SELECT DISTINCT * REPLACE (lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op)
  FROM product_changes
), counting AS (
  SELECT * FROM changes
  WHERE op IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
  SELECT 'landed' AS op, NULL AS valid_from, * FROM (SELECT DISTINCT * FROM products)
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_id, changed_at), changed_at AS valid_from FROM counting
), intervals AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM versions
)
SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount,
       product_classification, competitive_intensity, valid_from, valid_to
FROM intervals
WHERE op <> 'delete'
