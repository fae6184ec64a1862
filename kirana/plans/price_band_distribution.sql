SELECT category,
       CASE WHEN price IS NULL THEN 'unpriced' WHEN price < 500 THEN 'under_500' WHEN price < 5000 THEN '500_to_4999'
            WHEN price < 50000 THEN '5000_to_49999' ELSE '50000_plus' END AS band,
       count(*) AS documents, CAST(sum(stock) AS BIGINT) AS stock
FROM catalog_docs GROUP BY ALL
