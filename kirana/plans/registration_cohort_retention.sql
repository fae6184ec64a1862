-- after: loaded_tables
SELECT r.cohort, ((year(o.m) - year(r.cohort)) * 12 + month(o.m) - month(r.cohort))::INTEGER AS months_since,
       count(DISTINCT o.source_customer_id) AS active_customers, max(z.cohort_size) AS cohort_size
FROM (SELECT DISTINCT source_customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM orders_t) o
JOIN (SELECT DISTINCT source_customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort
      FROM clean_customers WHERE registration_date IS NOT NULL) r ON r.source_customer_id = o.source_customer_id
JOIN (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort, count(DISTINCT source_customer_id) AS cohort_size
      FROM clean_customers WHERE registration_date IS NOT NULL GROUP BY 1) z ON z.cohort = r.cohort
GROUP BY 1, 2
