-- after: loaded_tables
SELECT day, orders, revenue, CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7)::DOUBLE AS avg_7d
FROM (SELECT CAST(d.day AS DATE) AS day, coalesce(o.orders, 0) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(38,2)) AS revenue
      FROM (SELECT unnest(generate_series((SELECT min(order_date) FROM orders_t), (SELECT max(order_date) FROM orders_t), INTERVAL 1 DAY)) AS day) d
      LEFT JOIN (SELECT order_date, count(*) AS orders, sum(total_amount) AS revenue FROM orders_t GROUP BY 1) o
        ON o.order_date = CAST(d.day AS DATE))
