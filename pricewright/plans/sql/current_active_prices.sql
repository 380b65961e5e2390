-- Each product's last active price record.
SELECT product_id, price, updated_time, landed_at
FROM prices
WHERE active
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_time DESC, landed_at DESC, price_product_unique_id DESC NULLS LAST, price DESC NULLS LAST, active DESC NULLS LAST) = 1
