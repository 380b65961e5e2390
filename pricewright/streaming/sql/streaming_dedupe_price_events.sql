-- Each distinct price record once.
SELECT DISTINCT product_id, price, updated_time, active, price_product_unique_id, landed_at
FROM prices
