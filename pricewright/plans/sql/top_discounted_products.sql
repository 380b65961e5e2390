-- The 100 distinct clean products with the largest combined discount.
WITH clean AS (
  SELECT DISTINCT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM products WHERE NOT ((name IS NULL OR name = '') OR coalesce((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) >= 99, false))
), scored AS (
  SELECT product_id,
         (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS total_discount,
         (CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) * (1 + (CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 100) / nullif(1 - ((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) / 100, 0) AS gross_price
  FROM clean
)
SELECT CAST(row_number() OVER (ORDER BY total_discount DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, total_discount, gross_price
FROM scored
WHERE total_discount IS NOT NULL
ORDER BY total_discount DESC, product_id ASC
LIMIT 100
