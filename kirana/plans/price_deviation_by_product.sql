-- after: loaded_tables
SELECT s.source_product_id, p.price AS list_price, count(*) AS sales, min(s.unit_price) AS min_unit_price,
       max(s.unit_price) AS max_unit_price,
       CASE WHEN p.price IS NOT NULL AND p.price <> 0 THEN avg((p.price - s.unit_price)::DOUBLE / p.price::DOUBLE) END AS avg_discount,
       CAST(sum(CASE WHEN s.unit_price < p.price THEN 1 ELSE 0 END) AS BIGINT) AS below_list
FROM clean_sales s JOIN clean_products p ON p.source_product_id = s.source_product_id
WHERE s.unit_price IS NOT NULL
GROUP BY 1, 2
