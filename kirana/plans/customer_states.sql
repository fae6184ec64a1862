-- after: loaded_tables
, v_null AS (
  SELECT DISTINCT updated_at, v.customer_id,
    CASE WHEN first_name IN (SELECT t FROM tok) THEN NULL ELSE first_name END AS first_name,
    CASE WHEN last_name IN (SELECT t FROM tok) THEN NULL ELSE last_name END AS last_name,
    email,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
         THEN '+91-' || regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
    CASE WHEN city IN (SELECT t FROM tok) THEN NULL ELSE city END AS city,
    CAST(COALESCE(
      try_strptime(registration_date, '%Y-%m-%d'), try_strptime(registration_date, '%m/%d/%Y'),
      try_strptime(registration_date, '%m-%d-%Y'), try_strptime(registration_date, '%d/%m/%Y'),
      try_strptime(registration_date, '%d-%m-%Y')) AS DATE) AS registration_date
  FROM customer_versions v WHERE email IS NOT NULL AND email NOT IN (SELECT t FROM tok)),
v_settled AS (
  SELECT * FROM v_null QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY
    first_name NULLS FIRST, last_name NULLS FIRST, email, phone NULLS FIRST, city NULLS FIRST, registration_date NULLS FIRST) = 1),
v_changed AS (
  SELECT * FROM v_settled
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1
    OR lag(first_name) OVER w IS DISTINCT FROM first_name OR lag(last_name) OVER w IS DISTINCT FROM last_name
    OR lag(email) OVER w IS DISTINCT FROM email OR lag(phone) OVER w IS DISTINCT FROM phone
    OR lag(city) OVER w IS DISTINCT FROM city OR lag(registration_date) OVER w IS DISTINCT FROM registration_date),
states AS (
  SELECT customer_id AS source_customer_id, first_name, last_name, email, phone, city, registration_date,
    updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
  FROM v_changed)
