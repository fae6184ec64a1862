-- after: loaded_tables
SELECT k.source_customer_id, k.email_key, g.group_id, g.group_size
FROM (SELECT DISTINCT source_customer_id, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email_key
      FROM clean_customers WHERE email IS NOT NULL) k
JOIN (SELECT email_key, count(DISTINCT source_customer_id) AS group_size, min(source_customer_id) AS group_id
      FROM (SELECT DISTINCT source_customer_id, lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email_key
            FROM clean_customers WHERE email IS NOT NULL) GROUP BY 1 HAVING count(DISTINCT source_customer_id) > 1) g
  ON g.email_key = k.email_key
