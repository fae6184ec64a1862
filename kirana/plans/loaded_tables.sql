-- Cleaned feeds and loaded tables, stated in DuckDB SQL over the raw tables.
-- Shared WITH clauses; each report's SQL continues after them.
WITH
tok(t) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('None'), ('NaN'), ('nan'), ('<NA>')),
c_null AS (
  SELECT DISTINCT
    CASE WHEN customer_id IN (SELECT t FROM tok) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN first_name IN (SELECT t FROM tok) THEN NULL ELSE first_name END AS first_name,
    CASE WHEN last_name IN (SELECT t FROM tok) THEN NULL ELSE last_name END AS last_name,
    CASE WHEN email IN (SELECT t FROM tok) THEN NULL ELSE email END AS email,
    CASE WHEN phone IN (SELECT t FROM tok) THEN NULL ELSE phone END AS phone,
    CASE WHEN city IN (SELECT t FROM tok) THEN NULL ELSE city END AS city,
    CASE WHEN registration_date IN (SELECT t FROM tok) THEN NULL ELSE registration_date END AS registration_date
  FROM customers_raw),
clean_customers AS (
  SELECT customer_id AS source_customer_id, first_name, last_name, email,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
         THEN '+91-' || regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
    city,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(registration_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(registration_date, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(registration_date, '%m-%d-%Y') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(registration_date, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(registration_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(registration_date, '%d-%m-%Y') END
    ) AS DATE) AS registration_date
  FROM c_null WHERE email IS NOT NULL),
p_null AS (
  SELECT DISTINCT
    CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id,
    CASE WHEN product_name IN (SELECT t FROM tok) THEN NULL ELSE product_name END AS product_name,
    CASE WHEN category IN (SELECT t FROM tok) THEN NULL ELSE category END AS category,
    CASE WHEN price IN (SELECT t FROM tok) THEN NULL ELSE price END AS price,
    CASE WHEN stock_quantity IN (SELECT t FROM tok) THEN NULL ELSE stock_quantity END AS stock_quantity
  FROM products_raw),
p_typed AS (
  SELECT product_id AS source_product_id, product_name,
    COALESCE(upper(left(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1))
             || lower(substr(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 2)), 'Unknown') AS category,
    TRY_CAST(price AS DECIMAL(12,2)) AS price,
    COALESCE(CASE WHEN regexp_full_match(stock_quantity, '[+-]?[0-9]+(\.0*)?')
                  THEN TRY_CAST(regexp_extract(stock_quantity, '^([+-]?[0-9]+)', 1) AS INTEGER) END, 0) AS stock_quantity
  FROM p_null),
p_median AS (
  SELECT ROUND(CAST(quantile_cont(CAST(price AS DOUBLE), 0.5) AS DECIMAL(18,3)), 2) AS m FROM p_typed),
clean_products AS (
  SELECT source_product_id, product_name, category,
         CAST(COALESCE(price, (SELECT m FROM p_median)) AS DECIMAL(12,2)) AS price, stock_quantity
  FROM p_typed),
s_null AS (
  SELECT DISTINCT
    CASE WHEN transaction_id IN (SELECT t FROM tok) THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN customer_id IN (SELECT t FROM tok) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id,
    CASE WHEN quantity IN (SELECT t FROM tok) THEN NULL ELSE quantity END AS quantity,
    CASE WHEN unit_price IN (SELECT t FROM tok) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN transaction_date IN (SELECT t FROM tok) THEN NULL ELSE transaction_date END AS transaction_date,
    CASE WHEN status IN (SELECT t FROM tok) THEN NULL ELSE status END AS status,
    received_at
  FROM sales_raw),
s_typed AS (
  SELECT transaction_id, customer_id AS source_customer_id, product_id AS source_product_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+(\.0*)?')
         THEN TRY_CAST(regexp_extract(quantity, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
    TRY_CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(transaction_date, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(transaction_date, '%m-%d-%Y') END,
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(transaction_date, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(transaction_date, '%d-%m-%Y') END
    ) AS DATE) AS transaction_date,
    status, received_at
  FROM s_null),
clean_sales AS (
  SELECT transaction_id, source_customer_id, source_product_id, quantity, unit_price, transaction_date, status,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS subtotal, received_at
  FROM s_typed
  WHERE source_customer_id IS NOT NULL AND source_product_id IS NOT NULL AND transaction_date IS NOT NULL),
known_sales AS (
  SELECT * FROM clean_sales WHERE source_customer_id IN (SELECT source_customer_id FROM clean_customers)),
orders_t AS (
  SELECT source_customer_id, transaction_date AS order_date,
         CAST(COALESCE(SUM(subtotal), 0) AS DECIMAL(18,2)) AS total_amount, COUNT(*) AS items
  FROM known_sales GROUP BY 1, 2),
items_t AS (
  SELECT s.transaction_id, s.source_customer_id, s.transaction_date AS order_date,
         p.source_product_id, s.quantity, s.unit_price, s.subtotal, s.status, s.received_at, p.category
  FROM known_sales s LEFT JOIN clean_products p ON s.source_product_id = p.source_product_id)
