-- The price table once every product of the current price list has one active record, at its gross price.
WITH changes AS (
  SELECT * REPLACE (lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op)
  FROM product_changes
), winners AS (
  SELECT * FROM changes
  WHERE op IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
), catalogue AS (
  SELECT * FROM (SELECT DISTINCT * FROM products) WHERE product_id NOT IN (SELECT product_id FROM winners)
  UNION ALL BY NAME
  SELECT * EXCLUDE (op, change_id, changed_at) FROM winners WHERE op <> 'delete'
), parsed AS (
  SELECT product_id, name,
         CASE WHEN regexp_full_match(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "\0"
  FROM catalogue
), targets AS (
  SELECT product_id,
         TRY_CAST(round(TRY_CAST(CAST(cost * (1 + markup / 100) / nullif(1 - (base_discount + promotional_discount) / 100, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(12, 2)) AS target
  FROM parsed
  WHERE name <> '' AND coalesce(base_discount >= 0 AND base_discount < 99, true)
), records AS (
  SELECT *, active AND row_number() OVER (PARTITION BY product_id, active ORDER BY updated_time DESC, landed_at DESC, price_product_unique_id DESC NULLS LAST, price DESC NULLS LAST) = 1 AS latest
  FROM (SELECT DISTINCT * FROM prices)
)
SELECT r.product_id, price, updated_time, CASE WHEN active THEN coalesce(latest AND price = target, false) ELSE active END AS active,
       price_product_unique_id, landed_at
FROM records r LEFT JOIN targets t ON t.product_id = r.product_id
UNION ALL
SELECT product_id, target, TIMESTAMPTZ '2027-01-01 00:00:00+00', true, product_id || '-' || target, TIMESTAMPTZ '2027-01-01 00:00:00+00'
FROM targets t
WHERE target IS NOT NULL AND NOT EXISTS (SELECT 1 FROM records r WHERE r.product_id = t.product_id AND latest AND price = target)
