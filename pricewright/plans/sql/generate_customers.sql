-- One customer per customer-list line.
SELECT 'c' || CAST(row_number() OVER (ORDER BY line_id) - 1 AS VARCHAR) AS customer_id, line AS name
FROM name_lines
WHERE list_name = 'customer'
