-- after: loaded_tables
SELECT month, revenue, CAST(lag(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS prev_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0 THEN ((revenue - lag(revenue) OVER (ORDER BY month)) / lag(revenue) OVER (ORDER BY month))::DOUBLE END AS growth
FROM (SELECT CAST(d.m AS DATE) AS month, CAST(coalesce(o.revenue, 0) AS DECIMAL(38,2)) AS revenue
      FROM (SELECT unnest(generate_series((SELECT min(date_trunc('month', order_date)) FROM orders_t), (SELECT max(date_trunc('month', order_date)) FROM orders_t), INTERVAL 1 MONTH)) AS m) d
      LEFT JOIN (SELECT date_trunc('month', order_date) AS m, sum(total_amount) AS revenue FROM orders_t GROUP BY 1) o
        ON o.m = d.m)
