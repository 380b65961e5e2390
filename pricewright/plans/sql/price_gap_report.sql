-- Clean products' gross price against their current list price.
WITH clean AS (
  SELECT DISTINCT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM products WHERE NOT ((name IS NULL OR name = '') OR coalesce((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) >= 99, false))
), current AS (
  SELECT product_id, CAST(price AS DOUBLE) AS current_price
  FROM prices
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_time DESC, landed_at DESC, price_product_unique_id DESC NULLS LAST, price DESC NULLS LAST, active DESC NULLS LAST) = 1
)
SELECT c.product_id, (CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) * (1 + (CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 100) / nullif(1 - ((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) / 100, 0) AS gross_price, p.current_price,
       p.current_price - ((CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) * (1 + (CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 100) / nullif(1 - ((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) / 100, 0)) AS gap
FROM clean c JOIN current p ON p.product_id = c.product_id
