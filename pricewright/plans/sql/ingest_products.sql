-- The landed catalogue: start date as epoch milliseconds.
SELECT product_id, name, description, epoch_ms(start_date) AS start_date_ms, elasticity, markup, cost,
       base_discount, promotional_discount, product_classification, competitive_intensity
FROM products
