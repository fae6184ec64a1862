-- after: loaded_tables
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS rows,
       CAST(sum(CASE WHEN lag > 2 THEN 1 ELSE 0 END) AS BIGINT) AS late, max(lag)::INTEGER AS max_lag_days,
       CAST(coalesce(sum(CASE WHEN lag > 2 THEN subtotal END), 0) AS DECIMAL(38,2)) AS late_amount
FROM (SELECT *, floor((epoch(CAST(received_at AS TIMESTAMP)) - epoch(CAST(transaction_date AS TIMESTAMP))) / 86400) AS lag FROM clean_sales)
GROUP BY 1
