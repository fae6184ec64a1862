-- after: loaded_tables
SELECT o.source_customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, o.order_date, o.total_amount,
  'Pending' AS status,
  (SELECT list({'product_name': p.product_name, 'category': p.category, 'quantity': s.quantity, 'unit_price': s.unit_price,
                'subtotal': s.subtotal}
     ORDER BY p.product_name NULLS FIRST, p.category NULLS FIRST, s.quantity NULLS FIRST, s.unit_price NULLS FIRST, s.subtotal NULLS FIRST)
   FROM known_sales s LEFT JOIN clean_products p ON s.source_product_id = p.source_product_id
   WHERE s.source_customer_id = o.source_customer_id AND s.transaction_date = o.order_date) AS items
FROM orders_t o JOIN clean_customers c ON c.source_customer_id = o.source_customer_id
