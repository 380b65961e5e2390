-- Every distinct price record, loaded if its product exists.
SELECT DISTINCT product_id, price, updated_time, active, price_product_unique_id, landed_at,
       CASE WHEN product_id IN (SELECT product_id FROM products) THEN 'loaded' ELSE 'rejected' END AS route
FROM prices
