-- Price list of the clean rows of the current catalogue.
WITH current AS (
  WITH base AS (
    SELECT DISTINCT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM products
  ), changes AS (
    SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op_kind
    FROM product_changes
  ), winners AS (
    SELECT * FROM changes
    WHERE op_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
  )
  SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM base WHERE product_id NOT IN (SELECT product_id FROM winners)
  UNION ALL
  SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM winners WHERE op_kind <> 'delete'
)
SELECT product_id, description, cost, (CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) * (1 + (CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 100) / nullif(1 - ((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) / 100, 0) AS gross_price
FROM current
WHERE NOT ((name IS NULL OR name = '') OR coalesce((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) >= 99, false))
