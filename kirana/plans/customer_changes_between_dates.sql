-- after: loaded_tables
, typed AS (
  SELECT customer_id, updated_at,
    CASE WHEN first_name IN (SELECT t FROM tok) THEN NULL ELSE first_name END AS first_name,
    CASE WHEN last_name IN (SELECT t FROM tok) THEN NULL ELSE last_name END AS last_name,
    CASE WHEN email IN (SELECT t FROM tok) THEN NULL ELSE email END AS email,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
         THEN '+91-' || regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
    CASE WHEN city IN (SELECT t FROM tok) THEN NULL ELSE city END AS city,
    CAST(COALESCE(
      try_strptime(registration_date, '%Y-%m-%d'), try_strptime(registration_date, '%m/%d/%Y'),
      try_strptime(registration_date, '%m-%d-%Y'), try_strptime(registration_date, '%d/%m/%Y'),
      try_strptime(registration_date, '%d-%m-%Y')) AS DATE) AS registration_date
  FROM customer_versions),
at_start AS (
  SELECT * FROM typed WHERE updated_at < TIMESTAMP '2023-04-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, first_name NULLS FIRST, last_name NULLS FIRST,
    email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, registration_date NULLS FIRST) = 1),
at_end AS (
  SELECT * FROM typed WHERE updated_at < TIMESTAMP '2023-07-01'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, first_name NULLS FIRST, last_name NULLS FIRST,
    email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, registration_date NULLS FIRST) = 1),
both_states AS (
  SELECT COALESCE(a.customer_id, b.customer_id) AS id, a.email AS old_email, b.*,
    list_filter([
      CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END, CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
      CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END, CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END,
      CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
      CASE WHEN a.registration_date IS DISTINCT FROM b.registration_date THEN 'registration_date' END], lambda x: x IS NOT NULL) AS fields
  FROM (SELECT * FROM at_start WHERE email IS NOT NULL) a
  FULL JOIN (SELECT * FROM at_end WHERE email IS NOT NULL) b ON a.customer_id = b.customer_id)
SELECT id AS source_customer_id, CASE WHEN old_email IS NULL THEN 'added' WHEN email IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN old_email IS NULL OR email IS NULL THEN [] ELSE fields END AS changed_fields,
  first_name, last_name, email, phone, city, registration_date
FROM both_states WHERE len(fields) > 0
