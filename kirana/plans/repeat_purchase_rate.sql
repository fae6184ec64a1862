-- after: loaded_tables
SELECT month, count(*) AS customers, CAST(sum(CASE WHEN month > first_m THEN 1 ELSE 0 END) AS BIGINT) AS returning,
       sum(CASE WHEN month > first_m THEN 1 ELSE 0 END) / count(*) AS rate
FROM (SELECT *, min(month) OVER (PARTITION BY source_customer_id) AS first_m
      FROM (SELECT DISTINCT source_customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders_t))
GROUP BY 1
