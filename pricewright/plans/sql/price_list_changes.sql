-- Differences between the price lists before and after the change feed, from both complete lists.
WITH changes AS (
  SELECT * REPLACE (lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op)
  FROM product_changes
), winners AS (
  SELECT * FROM changes
  WHERE op IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
), catalogues AS (
  SELECT 'old' AS list, * FROM (SELECT DISTINCT * FROM products)
  UNION ALL BY NAME
  SELECT 'new' AS list, * FROM (SELECT DISTINCT * FROM products) WHERE product_id NOT IN (SELECT product_id FROM winners)
  UNION ALL BY NAME
  SELECT 'new' AS list, * EXCLUDE (op, change_id, changed_at) FROM winners WHERE op <> 'delete'
), parsed AS (
  SELECT list, product_id, name, description, cost AS cost_text,
         CASE WHEN regexp_full_match(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(COLUMNS('^(markup|cost|.*_discount)$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "\0"
  FROM catalogues
), entries AS (
  SELECT list, product_id, description, cost_text,
         cost * (1 + markup / 100) / nullif(1 - (base_discount + promotional_discount) / 100, 0) AS gross_price
  FROM parsed
  WHERE name <> '' AND coalesce(base_discount >= 0 AND base_discount < 99, true)
), compared AS (
  SELECT coalesce(n.product_id, o.product_id) AS product_id,
         CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed'
              WHEN n.description IS DISTINCT FROM o.description OR n.cost_text IS DISTINCT FROM o.cost_text
                OR NOT (coalesce(abs(n.gross_price - o.gross_price) <= 1e-9 * greatest(abs(n.gross_price), abs(o.gross_price)),
                                 n.gross_price IS NULL AND o.gross_price IS NULL)) THEN 'changed' END AS status,
         n.description, n.cost_text AS cost, n.gross_price, o.gross_price AS old_gross_price
  FROM (SELECT * FROM entries WHERE list = 'new') n
  FULL JOIN (SELECT * FROM entries WHERE list = 'old') o ON n.product_id = o.product_id
)
SELECT * FROM compared WHERE status IS NOT NULL
