-- Distinct price records with their product's attributes.
WITH catalogue AS (
  SELECT DISTINCT product_id, name, product_classification, elasticity, competitive_intensity FROM products
)
SELECT p.product_id, p.updated_time, p.landed_at, p.price_product_unique_id, p.price, p.active,
       c.name, c.product_classification, c.elasticity, c.competitive_intensity
FROM (SELECT DISTINCT * FROM prices) p
LEFT JOIN catalogue c ON c.product_id = p.product_id
