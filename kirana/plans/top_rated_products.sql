SELECT product_id, min(name) AS name, avg(r.rating)::DOUBLE AS avg_rating
FROM (SELECT product_id, name, unnest(reviews) AS r FROM catalog_docs)
GROUP BY product_id HAVING avg(r.rating) >= 4.0
