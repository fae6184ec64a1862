-- after: loaded_tables
SELECT transaction_id, source_customer_id, source_product_id, quantity, unit_price, transaction_date, status, subtotal,
       CAST(received_at AS TIMESTAMP) AS received_at
FROM clean_sales
