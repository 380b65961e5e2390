-- Average price in force at each month's end per product classification: every product in every month, counted plainly.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(updated_time)), date_trunc('month', max(updated_time)), INTERVAL 1 MONTH)) AS month
  FROM prices
), records AS (
  SELECT *, lead(updated_time) OVER (PARTITION BY product_id ORDER BY updated_time, landed_at, price_product_unique_id NULLS FIRST, price NULLS FIRST, active NULLS FIRST) AS until
  FROM (SELECT DISTINCT * FROM prices)
), segments AS (
  SELECT DISTINCT product_id, lower(regexp_replace(product_classification, '^\s+|\s+$', '', 'g')) AS product_classification
  FROM products
)
SELECT CAST(month AS DATE) AS month, product_classification, count(*) AS products, count(price) AS priced,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM months
JOIN records r ON r.updated_time < month + INTERVAL 1 MONTH AND (r.until IS NULL OR r.until >= month + INTERVAL 1 MONTH)
LEFT JOIN segments s ON s.product_id = r.product_id
GROUP BY ALL
