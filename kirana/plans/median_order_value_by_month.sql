-- after: loaded_tables
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(quantile_cont(CAST(total_amount AS DECIMAL(38,3)), 0.5) AS DECIMAL(20,3)) AS median_amount,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM orders_t GROUP BY 1
