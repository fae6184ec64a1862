-- after: loaded_tables
SELECT source_customer_id, count(*) AS orders, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM orders_t) - max(order_date) AS INTEGER) AS days_inactive,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend
FROM orders_t GROUP BY 1
HAVING count(*) >= 3 AND (SELECT max(order_date) FROM orders_t) - max(order_date) > 90
