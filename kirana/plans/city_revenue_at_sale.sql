-- after: customer_states
, placed AS (
  SELECT s.source_customer_id, s.transaction_date, s.subtotal,
    COALESCE((SELECT max_by({'c': h.city}, h.valid_from) FROM states h
              WHERE h.source_customer_id = s.source_customer_id AND h.valid_from < s.transaction_date + INTERVAL 1 DAY),
             (SELECT min_by({'c': h.city}, h.valid_from) FROM states h WHERE h.source_customer_id = s.source_customer_id)) AS home
  FROM clean_sales s WHERE s.source_customer_id IN (SELECT source_customer_id FROM states))
SELECT lower(regexp_replace(home.c, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS city,
  CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS sales,
  COUNT(DISTINCT source_customer_id) AS customers, COALESCE(SUM(subtotal), 0) AS revenue
FROM placed GROUP BY 1, 2
