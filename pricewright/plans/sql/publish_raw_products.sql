-- One search document per distinct product id.
SELECT DISTINCT product_id AS id, description,
       CAST(CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS FLOAT) AS cost,
       CAST(CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS FLOAT) AS markup
FROM products
