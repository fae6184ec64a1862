-- after: loaded_tables
SELECT CASE WHEN GROUPING(category, month) = 0 THEN 'detail' WHEN GROUPING(category, month) = 1 THEN 'category' ELSE 'total' END AS level,
       category, month, count(*) AS items, CAST(sum(subtotal) AS DECIMAL(38,2)) AS revenue
FROM (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, subtotal FROM items_t WHERE source_product_id IS NOT NULL)
GROUP BY ROLLUP (category, month)
