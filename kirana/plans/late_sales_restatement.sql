-- after: loaded_tables
SELECT month, CAST(coalesce(sum(CASE WHEN received_at < close THEN subtotal END), 0) AS DECIMAL(38,2)) AS known_amount,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS final_amount,
       CAST(coalesce(sum(subtotal), 0) - coalesce(sum(CASE WHEN received_at < close THEN subtotal END), 0) AS DECIMAL(38,2)) AS restated,
       CAST(sum(CASE WHEN received_at >= close THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close FROM clean_sales)
GROUP BY month
