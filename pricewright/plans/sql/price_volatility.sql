-- Spread of each product's distinct price records.
SELECT product_id,
       CAST(count(*) AS BIGINT) AS updates,
       CAST(count(price) AS BIGINT) AS priced,
       min(price) AS min_price,
       max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       stddev_samp(CAST(price AS DOUBLE)) AS stddev_price
FROM (SELECT DISTINCT * FROM prices) p
GROUP BY product_id
