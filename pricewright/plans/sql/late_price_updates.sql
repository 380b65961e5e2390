-- Distinct price records that landed more than 24 hours after taking effect.
SELECT product_id, updated_time, landed_at, price_product_unique_id, price,
       CAST(epoch_us(landed_at) - epoch_us(updated_time) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM prices) p
WHERE epoch_us(landed_at) - epoch_us(updated_time) > 86400000000
