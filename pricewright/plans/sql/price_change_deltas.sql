-- Previous price and change of each distinct price record.
SELECT product_id, updated_time, landed_at, price_product_unique_id, price, previous_price,
       CAST(price - previous_price AS DECIMAL(13,2)) AS delta
FROM (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY updated_time ASC, landed_at ASC, price_product_unique_id ASC NULLS FIRST, price ASC NULLS FIRST, active ASC NULLS FIRST) AS previous_price
  FROM (SELECT DISTINCT * FROM prices) p
) q
