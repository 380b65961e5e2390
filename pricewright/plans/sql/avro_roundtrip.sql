-- The catalogue, unchanged.
SELECT product_id, name, description, start_date, elasticity, markup, cost, base_discount, promotional_discount, product_classification, competitive_intensity
FROM products
