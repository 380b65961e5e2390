-- Four columns of the landed catalogue.
SELECT product_id, description, cost, markup
FROM products
