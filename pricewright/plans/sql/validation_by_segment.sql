-- Validation outcome counts per product classification.
WITH counted AS (
  SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity, count(*) AS n FROM products GROUP BY ALL
), flagged AS (
  SELECT lower(regexp_replace(product_classification, '^\s+|\s+$', '', 'g')) AS product_classification,
         n, (name IS NULL OR name = '') AS bn, coalesce((CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) >= 99, false) AS bd
  FROM counted
)
SELECT product_classification,
       CAST(sum(n) AS BIGINT) AS input_rows,
       CAST(sum(CASE WHEN NOT (bn OR bd) THEN n ELSE 0 END) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE bn OR bd) AS BIGINT) AS rejected_rows,
       CAST(sum(CASE WHEN bn THEN n ELSE 0 END) AS BIGINT) AS invalid_name_rows,
       CAST(sum(CASE WHEN bd THEN n ELSE 0 END) AS BIGINT) AS invalid_discount_rows
FROM flagged
GROUP BY product_classification
