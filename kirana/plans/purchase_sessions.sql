-- after: loaded_tables
SELECT source_customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS amount
FROM (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source_customer_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY source_customer_id ORDER BY order_date) AS gap
            FROM orders_t))
GROUP BY source_customer_id, session
