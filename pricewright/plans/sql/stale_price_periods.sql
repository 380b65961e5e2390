-- Periods in which the last price in effect had not landed yet, so that an older one was shown.
WITH records AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_time, landed_at, price_product_unique_id NULLS FIRST, price NULLS FIRST, active NULLS FIRST) AS k
  FROM (SELECT DISTINCT * FROM prices)
), events AS (
  SELECT product_id, since, max(due) AS due, max(shown) AS shown
  FROM (
    SELECT product_id, updated_time AS since, k AS due, NULL AS shown FROM records
    UNION ALL
    SELECT product_id, greatest(updated_time, landed_at), NULL, k FROM records
  )
  GROUP BY ALL
), states AS (
  SELECT product_id, since, max(due) OVER so_far AS due, max(shown) OVER so_far AS shown
  FROM events WINDOW so_far AS (PARTITION BY product_id ORDER BY since)
), priced AS (
  SELECT s.product_id, since, d.price AS due_price, h.price AS shown_price
  FROM states s
  LEFT JOIN records d ON d.product_id = s.product_id AND d.k = s.due
  LEFT JOIN records h ON h.product_id = s.product_id AND h.k = s.shown
), turns AS (
  SELECT * FROM priced
  WINDOW w AS (PARTITION BY product_id ORDER BY since)
  QUALIFY row_number() OVER w = 1
    OR due_price IS DISTINCT FROM lag(due_price) OVER w OR shown_price IS DISTINCT FROM lag(shown_price) OVER w
), periods AS (
  SELECT product_id, since AS from_time, lead(since) OVER (PARTITION BY product_id ORDER BY since) AS to_time, due_price, shown_price
  FROM turns
)
SELECT * FROM periods WHERE due_price IS DISTINCT FROM shown_price
