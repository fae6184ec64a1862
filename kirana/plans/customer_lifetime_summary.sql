-- after: loaded_tables
SELECT source_customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spent,
       (sum(total_amount) / count(*))::DOUBLE AS avg_order_value
FROM orders_t GROUP BY 1
