-- after: customer_states
, accounts AS (
  SELECT customer_id AS id, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email_key
  FROM v_settled QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
owners AS (SELECT *, CASE WHEN contains(email_key, '@') THEN email_key ELSE chr(10) || id END AS who FROM accounts),
their_rows AS (SELECT who, v.* FROM v_null v JOIN owners o ON v.customer_id = o.id),
bought AS (
  SELECT who, COUNT(DISTINCT transaction_date) AS orders, SUM(subtotal) AS spend
  FROM clean_sales s JOIN owners o ON s.source_customer_id = o.id GROUP BY 1)
SELECT MIN(id) AS customer_id, list_sort(list(DISTINCT id)) AS source_ids, MIN(email_key) AS email_key,
  (SELECT first_name FROM their_rows r WHERE r.who = o.who AND first_name IS NOT NULL ORDER BY updated_at DESC, first_name LIMIT 1) AS first_name,
  (SELECT last_name FROM their_rows r WHERE r.who = o.who AND last_name IS NOT NULL ORDER BY updated_at DESC, last_name LIMIT 1) AS last_name,
  (SELECT phone FROM their_rows r WHERE r.who = o.who AND phone IS NOT NULL ORDER BY updated_at DESC, phone LIMIT 1) AS phone,
  (SELECT city FROM their_rows r WHERE r.who = o.who AND city IS NOT NULL ORDER BY updated_at DESC, city LIMIT 1) AS city,
  (SELECT MIN(registration_date) FROM their_rows r WHERE r.who = o.who) AS registration_date,
  COALESCE((SELECT orders FROM bought b WHERE b.who = o.who), 0) AS orders,
  COALESCE((SELECT spend FROM bought b WHERE b.who = o.who), 0) AS spend
FROM owners o GROUP BY who
