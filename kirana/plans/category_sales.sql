-- after: loaded_tables
SELECT category, CAST(COUNT(DISTINCT source_product_id) AS BIGINT) AS num_products,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold, CAST(SUM(subtotal) AS DECIMAL(38,2)) AS total_revenue
FROM items_t WHERE source_product_id IS NOT NULL
GROUP BY category HAVING SUM(subtotal) > 10000
ORDER BY total_revenue DESC
