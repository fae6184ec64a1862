-- after: loaded_tables
SELECT source_customer_id, count(*) AS orders, avg(gap)::DOUBLE AS avg_gap_days,
       min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days
FROM (SELECT source_customer_id, order_date - lag(order_date) OVER (PARTITION BY source_customer_id ORDER BY order_date) AS gap
      FROM orders_t)
GROUP BY 1 HAVING count(*) >= 2
