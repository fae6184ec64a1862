-- after: loaded_tables
SELECT city, source_customer_id, spend, rnk::INTEGER AS rank FROM (
  SELECT lower(regexp_replace(c.city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS city, s.source_customer_id, s.spend,
         rank() OVER (PARTITION BY lower(regexp_replace(c.city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) ORDER BY s.spend DESC) AS rnk
  FROM (SELECT source_customer_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend FROM orders_t GROUP BY 1) s
  JOIN clean_customers c ON c.source_customer_id = s.source_customer_id)
WHERE rnk <= 5
