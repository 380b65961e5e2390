-- The catalogue as of 2023-01-01T00:00:00Z.
WITH base AS (
  SELECT DISTINCT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM products
), changes AS (
  SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_kind
  FROM product_changes
), winners AS (
  SELECT * FROM changes
  WHERE op_kind IN ('insert', 'update', 'delete')
    AND changed_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM base WHERE product_id NOT IN (SELECT product_id FROM winners)
UNION ALL
SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM winners WHERE op_kind <> 'delete'
