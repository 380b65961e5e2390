-- The catalogue with measures as decimal(12,2).
SELECT product_id, name, description, start_date, elasticity,
       CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS markup,
       CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS cost,
       CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS base_discount,
       CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS promotional_discount,
       product_classification, competitive_intensity
FROM products
