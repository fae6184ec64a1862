-- after: loaded_tables
SELECT category,
  CAST(sum(CASE WHEN month(order_date) = 1 THEN subtotal END) AS DECIMAL(38,2)) AS m01,
  CAST(sum(CASE WHEN month(order_date) = 2 THEN subtotal END) AS DECIMAL(38,2)) AS m02,
  CAST(sum(CASE WHEN month(order_date) = 3 THEN subtotal END) AS DECIMAL(38,2)) AS m03,
  CAST(sum(CASE WHEN month(order_date) = 4 THEN subtotal END) AS DECIMAL(38,2)) AS m04,
  CAST(sum(CASE WHEN month(order_date) = 5 THEN subtotal END) AS DECIMAL(38,2)) AS m05,
  CAST(sum(CASE WHEN month(order_date) = 6 THEN subtotal END) AS DECIMAL(38,2)) AS m06,
  CAST(sum(CASE WHEN month(order_date) = 7 THEN subtotal END) AS DECIMAL(38,2)) AS m07,
  CAST(sum(CASE WHEN month(order_date) = 8 THEN subtotal END) AS DECIMAL(38,2)) AS m08,
  CAST(sum(CASE WHEN month(order_date) = 9 THEN subtotal END) AS DECIMAL(38,2)) AS m09,
  CAST(sum(CASE WHEN month(order_date) = 10 THEN subtotal END) AS DECIMAL(38,2)) AS m10,
  CAST(sum(CASE WHEN month(order_date) = 11 THEN subtotal END) AS DECIMAL(38,2)) AS m11,
  CAST(sum(CASE WHEN month(order_date) = 12 THEN subtotal END) AS DECIMAL(38,2)) AS m12,
  CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS total
FROM items_t WHERE source_product_id IS NOT NULL AND order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'
GROUP BY category
