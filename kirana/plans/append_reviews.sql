WITH n AS (
  SELECT product_id, user_id, CAST(NULL AS VARCHAR) AS username, rating, comment,
         strftime(review_time, '%Y-%m-%d') AS date,
         row_number() OVER (PARTITION BY product_id ORDER BY review_time NULLS FIRST, user_id NULLS FIRST,
                            rating NULLS FIRST, comment NULLS FIRST) AS k
  FROM new_reviews),
d AS (SELECT product_id, coalesce(len(reviews), 0) AS n_old, reviews FROM catalog_docs),
old AS (
  SELECT product_id, unnest(range(1, len(reviews) + 1)) AS position, unnest(reviews) AS r FROM d WHERE len(reviews) > 0),
added AS (
  SELECT d.product_id, d.n_old + n.k AS position, n.user_id, n.username, n.rating, n.comment, n.date
  FROM d JOIN n ON d.product_id = n.product_id)
SELECT product_id, position::INTEGER AS position, r.user_id, r.username, r.rating, r.comment, r.date FROM old
UNION ALL
SELECT product_id, position::INTEGER, user_id, username, rating, comment, date FROM added
