WITH priced AS (
  SELECT product_id, saved_at, MIN(price) AS price FROM catalog_revisions WHERE price IS NOT NULL GROUP BY 1, 2),
changed AS (
  SELECT *, lag(price) OVER w AS previous FROM priced
  WINDOW w AS (PARTITION BY product_id ORDER BY saved_at)
  QUALIFY lag(price) OVER w IS DISTINCT FROM price),
periods AS (
  SELECT price, previous, saved_at AS valid_from, lead(saved_at) OVER (PARTITION BY product_id ORDER BY saved_at) AS valid_to FROM changed),
reduced AS (
  SELECT valid_from, LEAST(COALESCE(valid_to, valid_from + INTERVAL 30 DAY), valid_from + INTERVAL 30 DAY) AS until
  FROM periods WHERE price < previous),
moments AS (
  SELECT UNNEST(generate_series(MIN(date_trunc('day', valid_from))::TIMESTAMP, MAX(date_trunc('day', valid_from))::TIMESTAMP, INTERVAL 1 DAY)) AS moment
  FROM periods
  UNION SELECT valid_from::TIMESTAMP FROM reduced),
counted AS (
  SELECT moment, (SELECT COUNT(*) FROM reduced r WHERE r.valid_from::TIMESTAMP <= moment AND moment < r.until::TIMESTAMP) AS products FROM moments)
SELECT CAST(moment AS DATE) AS day, products, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY products DESC, moment) = 1
