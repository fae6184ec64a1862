WITH priced AS (
  SELECT product_id, saved_at, MIN(price) AS price FROM catalog_revisions WHERE price IS NOT NULL GROUP BY 1, 2),
changed AS (
  SELECT *, lag(price) OVER w AS previous FROM priced
  WINDOW w AS (PARTITION BY product_id ORDER BY saved_at)
  QUALIFY lag(price) OVER w IS DISTINCT FROM price)
SELECT product_id, price, saved_at AS valid_from, lead(saved_at) OVER (PARTITION BY product_id ORDER BY saved_at) AS valid_to,
  previous AS previous_price, CAST(price - previous AS DOUBLE) / NULLIF(CAST(previous AS DOUBLE), 0) AS change
FROM changed
