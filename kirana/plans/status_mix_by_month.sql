-- after: loaded_tables
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       coalesce(upper(left(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1)) || lower(substr(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 2)), 'Unknown') AS status_norm,
       count(*) AS sales, CAST(sum(subtotal) AS DECIMAL(38,2)) AS amount
FROM clean_sales GROUP BY 1, 2
