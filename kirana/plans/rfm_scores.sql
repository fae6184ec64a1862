-- after: loaded_tables
SELECT source_customer_id, recency_days, frequency, monetary,
  (1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, source_customer_id) - 1) / count(*) OVER ()))::INTEGER AS r_score,
  (1 + floor(5 * (row_number() OVER (ORDER BY frequency, source_customer_id) - 1) / count(*) OVER ()))::INTEGER AS f_score,
  (1 + floor(5 * (row_number() OVER (ORDER BY monetary, source_customer_id) - 1) / count(*) OVER ()))::INTEGER AS m_score
FROM (SELECT source_customer_id, CAST((SELECT max(order_date) FROM orders_t) - max(order_date) AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(38,2)) AS monetary
      FROM orders_t GROUP BY 1)
