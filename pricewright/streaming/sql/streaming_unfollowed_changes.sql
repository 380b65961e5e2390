WITH changes AS (
    SELECT DISTINCT change_id, product_id, changed_at
    FROM product_changes
    WHERE regexp_replace(lower(op), '^\s+|\s+$', '', 'g') IN ('insert', 'update')
), records AS (
    SELECT DISTINCT product_id, updated_time
    FROM prices
    WHERE landed_at <= updated_time + INTERVAL 720 HOURS
), closed AS (
    SELECT least((SELECT max(changed_at) FROM changes), (SELECT max(updated_time) FROM records)) - INTERVAL 720 HOURS AS before
)
SELECT change_id, product_id, changed_at
FROM changes c
WHERE changed_at + INTERVAL 168 HOURS < (SELECT before FROM closed)
  AND NOT EXISTS (
      SELECT 1 FROM records r
      WHERE r.product_id = c.product_id AND r.updated_time BETWEEN c.changed_at AND c.changed_at + INTERVAL 168 HOURS
  )
