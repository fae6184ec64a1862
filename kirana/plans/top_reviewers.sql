SELECT user_id, reviews, products, avg_rating, rnk::INTEGER AS rank FROM (
  SELECT user_id, count(*) AS reviews, count(DISTINCT product_id) AS products, avg(rating)::DOUBLE AS avg_rating,
         rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM (SELECT product_id, r.user_id AS user_id, r.rating AS rating
        FROM (SELECT product_id, unnest(reviews) AS r FROM catalog_docs)) WHERE user_id IS NOT NULL
  GROUP BY user_id)
WHERE rnk <= 100
