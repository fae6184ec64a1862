SELECT product_id, min({'n': name, 'c': category}).n AS name, min({'n': name, 'c': category}).c AS category,
       count(*) AS documents
FROM catalog_docs
GROUP BY product_id
HAVING max(coalesce(len(reviews), 0)) = 0
   AND product_id NOT IN (SELECT product_id FROM new_reviews)
