-- after: loaded_tables
SELECT 'email' AS kind, email AS value, count(*) AS rows, count(DISTINCT source_customer_id) AS source_ids
FROM clean_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'product_name', product_name, count(*), count(DISTINCT source_product_id)
FROM clean_products WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) > 1
