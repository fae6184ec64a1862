-- after: loaded_tables
SELECT rpad(monthname(m), 9, ' ') AS month_name, total_orders, monthly_revenue,
       CAST(SUM(monthly_revenue) OVER (ORDER BY m) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT date_trunc('month', order_date) AS m, CAST(COUNT(*) AS BIGINT) AS total_orders,
             CAST(SUM(total_amount) AS DECIMAL(38,2)) AS monthly_revenue
      FROM orders_t WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' GROUP BY 1)
ORDER BY m
