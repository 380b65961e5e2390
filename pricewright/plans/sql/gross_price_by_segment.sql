-- Gross-price summary of distinct clean products per segment.
WITH clean AS (
  SELECT DISTINCT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity FROM products WHERE NOT ((name IS NULL OR name = '') OR coalesce((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) >= 99, false))
), priced AS (
  SELECT lower(regexp_replace(product_classification, '^\s+|\s+$', '', 'g')) AS product_classification,
         lower(regexp_replace(elasticity, '^\s+|\s+$', '', 'g')) AS elasticity,
         product_id,
         (CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) * (1 + (CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 100) / nullif(1 - ((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) + (CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) / 100, 0) AS gross_price
  FROM clean
)
SELECT product_classification, elasticity,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(gross_price) AS BIGINT) AS priced,
       avg(gross_price) AS avg_gross_price,
       min(gross_price) AS min_gross_price,
       max(gross_price) AS max_gross_price
FROM priced
GROUP BY product_classification, elasticity
