WITH priced AS (
  SELECT product_id, saved_at, MIN(price) AS price FROM catalog_revisions WHERE price IS NOT NULL GROUP BY 1, 2),
changed AS (
  SELECT * FROM priced
  QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY saved_at) IS DISTINCT FROM price)
SELECT r.product_id, r.user_id, r.rating, r.review_time, c.price, c.saved_at AS price_since
FROM new_reviews r ASOF LEFT JOIN changed c ON r.product_id = c.product_id AND r.review_time >= c.saved_at
