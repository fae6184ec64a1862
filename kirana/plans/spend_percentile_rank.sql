-- after: loaded_tables
SELECT source_customer_id, spend, CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY spend) END AS percent_rank,
       cume_dist() OVER (ORDER BY spend) AS cume_dist
FROM (SELECT source_customer_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend FROM orders_t GROUP BY 1)
