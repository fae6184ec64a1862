-- after: loaded_tables
SELECT category, source_product_id, product_name, quantity, revenue, rnk::INTEGER AS rank FROM (
  SELECT p.category, p.source_product_id, p.product_name, CAST(sum(i.quantity) AS BIGINT) AS quantity,
         CAST(sum(i.subtotal) AS DECIMAL(38,2)) AS revenue,
         rank() OVER (PARTITION BY p.category ORDER BY sum(i.subtotal) DESC NULLS LAST) AS rnk
  FROM items_t i JOIN clean_products p ON p.source_product_id = i.source_product_id
  GROUP BY p.category, p.source_product_id, p.product_name)
WHERE rnk <= 10
