-- Products whose current list price is below their cost.
WITH costs AS (
  SELECT DISTINCT product_id, CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cost FROM products
), current AS (
  SELECT product_id, CAST(price AS DOUBLE) AS current_price
  FROM prices
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_time DESC, landed_at DESC, price_product_unique_id DESC NULLS LAST, price DESC NULLS LAST, active DESC NULLS LAST) = 1
)
SELECT c.product_id, c.cost, p.current_price, c.cost - p.current_price AS shortfall
FROM costs c JOIN current p ON p.product_id = c.product_id
WHERE c.cost IS NOT NULL AND p.current_price IS NOT NULL AND p.current_price < c.cost
