-- Every price record with the gross price of its product's catalogue row at the moment it took effect.
WITH changes AS (
  SELECT DISTINCT * REPLACE (lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op)
  FROM product_changes
), counting AS (
  SELECT * FROM changes
  WHERE op IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
  SELECT 'landed' AS op, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since, * FROM (SELECT DISTINCT * FROM products)
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_id, changed_at), changed_at AS since FROM counting
), parsed AS (
  SELECT product_id, since, op, name,
         CASE WHEN regexp_full_match(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "\0"
  FROM versions
), priced AS (
  SELECT product_id, since,
         CASE WHEN op <> 'delete' AND name <> '' AND coalesce(base_discount >= 0 AND base_discount < 99, true)
              THEN cost * (1 + markup / 100) / nullif(1 - (base_discount + promotional_discount) / 100, 0) END AS gross_price
  FROM parsed
)
SELECT r.product_id, r.updated_time, r.landed_at, r.price_product_unique_id, r.price, r.active, v.gross_price,
       CAST(r.price AS DOUBLE) - v.gross_price AS gap
FROM (SELECT DISTINCT * FROM prices) r
ASOF LEFT JOIN priced v ON r.product_id = v.product_id AND r.updated_time >= v.since
