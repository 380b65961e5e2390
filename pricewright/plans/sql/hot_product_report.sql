-- Products holding at least 1% of the distinct price records or of the change events.
WITH r AS (
  SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM prices) p GROUP BY product_id
), c AS (
  SELECT product_id, count(*) AS n FROM (SELECT DISTINCT product_id, change_id FROM product_changes) e GROUP BY product_id
), totals AS (
  SELECT (SELECT sum(n) FROM r) AS tr, (SELECT sum(n) FROM c) AS tc
), joined AS (
  SELECT coalesce(r.product_id, c.product_id) AS product_id,
         CAST(coalesce(r.n, 0) AS BIGINT) AS price_records,
         CAST(coalesce(c.n, 0) AS BIGINT) AS change_events
  FROM r FULL OUTER JOIN c ON r.product_id = c.product_id
)
SELECT product_id,
       price_records,
       CAST(price_records AS DOUBLE) / CAST(greatest(tr, 1) AS DOUBLE) AS price_share,
       change_events,
       CAST(change_events AS DOUBLE) / CAST(greatest(tc, 1) AS DOUBLE) AS change_share
FROM joined, totals
WHERE CAST(price_records AS DOUBLE) / CAST(greatest(tr, 1) AS DOUBLE) >= 0.01
   OR CAST(change_events AS DOUBLE) / CAST(greatest(tc, 1) AS DOUBLE) >= 0.01
