-- Quality profile of the four measure columns.
SELECT 'markup' AS measure,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE markup IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE markup IS NOT NULL AND regexp_replace(markup, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS empty_rows,
       CAST(count(*) FILTER (WHERE markup IS NOT NULL AND regexp_replace(markup, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS unparsable_rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS parsed_rows,
       min(CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(regexp_replace(markup, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(markup, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS max_value
FROM products
UNION ALL
SELECT 'cost' AS measure,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE cost IS NOT NULL AND regexp_replace(cost, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS empty_rows,
       CAST(count(*) FILTER (WHERE cost IS NOT NULL AND regexp_replace(cost, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS unparsable_rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS parsed_rows,
       min(CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(regexp_replace(cost, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(cost, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS max_value
FROM products
UNION ALL
SELECT 'base_discount' AS measure,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE base_discount IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE base_discount IS NOT NULL AND regexp_replace(base_discount, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS empty_rows,
       CAST(count(*) FILTER (WHERE base_discount IS NOT NULL AND regexp_replace(base_discount, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS unparsable_rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS parsed_rows,
       min(CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(regexp_replace(base_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(base_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS max_value
FROM products
UNION ALL
SELECT 'promotional_discount' AS measure,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE promotional_discount IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE promotional_discount IS NOT NULL AND regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS empty_rows,
       CAST(count(*) FILTER (WHERE promotional_discount IS NOT NULL AND regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS unparsable_rows,
       CAST(count(*) FILTER (WHERE regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS parsed_rows,
       min(CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS min_value,
       max(CASE WHEN regexp_full_match(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(promotional_discount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS max_value
FROM products
