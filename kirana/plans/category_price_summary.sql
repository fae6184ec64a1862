SELECT category, avg(price)::DOUBLE AS avg_price, count(*) AS product_count
FROM catalog_docs GROUP BY category ORDER BY avg_price DESC NULLS LAST
