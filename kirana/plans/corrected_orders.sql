-- after: loaded_tables
, latest AS (SELECT transaction_id, MAX(received_at) AS at FROM clean_sales GROUP BY 1),
marked AS (
  SELECT s.*, s.received_at = l.at AS valid, lower(trim(COALESCE(s.status, 'unknown'), E' \t\n\r')) AS state
  FROM clean_sales s JOIN latest l USING (transaction_id)
  WHERE s.source_customer_id IN (SELECT source_customer_id FROM clean_customers))
SELECT source_customer_id, transaction_date AS order_date, COALESCE(SUM(subtotal), 0) AS loaded_amount,
  COUNT(DISTINCT transaction_id) FILTER (valid) AS transactions,
  COALESCE(SUM(subtotal) FILTER (valid AND state = 'completed'), 0) AS completed_amount,
  COALESCE(SUM(subtotal) FILTER (valid AND state = 'pending'), 0) AS pending_amount,
  COALESCE(SUM(subtotal) FILTER (valid AND state = 'cancelled'), 0) AS cancelled_amount,
  COALESCE(SUM(subtotal) FILTER (valid AND state = 'returned'), 0) AS returned_amount,
  COALESCE(SUM(subtotal) FILTER (valid AND state NOT IN ('completed', 'pending', 'cancelled', 'returned')), 0) AS other_amount
FROM marked GROUP BY 1, 2
