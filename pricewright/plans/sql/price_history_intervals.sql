-- Validity interval of each distinct price record.
SELECT product_id, updated_time, landed_at, price_product_unique_id, price, active,
       updated_time AS valid_from,
       lead(updated_time) OVER (PARTITION BY product_id ORDER BY updated_time ASC, landed_at ASC, price_product_unique_id ASC NULLS FIRST, price ASC NULLS FIRST, active ASC NULLS FIRST) AS valid_to
FROM (SELECT DISTINCT * FROM prices) p
