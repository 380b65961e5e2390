-- Distinct price records, products touched and average price per UTC day of effective time.
SELECT CAST(timezone('UTC', updated_time) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS updates,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM (SELECT DISTINCT * FROM prices) p
GROUP BY 1
