-- after: loaded_tables
SELECT source_customer_id, CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS total,
       CAST(coalesce(sum(CASE WHEN upper(left(trim(status), 1)) || lower(substr(trim(status), 2)) IN ('Cancelled', 'Returned') THEN subtotal END), 0) AS DECIMAL(38,2)) AS voided,
       CASE WHEN coalesce(sum(subtotal), 0) <> 0 THEN
         (coalesce(sum(CASE WHEN upper(left(trim(status), 1)) || lower(substr(trim(status), 2)) IN ('Cancelled', 'Returned') THEN subtotal END), 0) / sum(subtotal))::DOUBLE END AS share
FROM items_t GROUP BY 1
