-- after: loaded_tables
SELECT lower(regexp_replace(regexp_replace(product_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS name_key,
       count(DISTINCT source_product_id) AS products, min(source_product_id) AS first_id, count(DISTINCT category) AS categories
FROM clean_products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source_product_id) > 1
