WITH e AS (
  SELECT category, date_trunc('month', CAST(CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                               THEN try_strptime(r.date, '%Y-%m-%d') END AS DATE)) AS month, r.rating AS rating
  FROM (SELECT category, unnest(reviews) AS r FROM catalog_docs)),
n AS (
  SELECT d.category, date_trunc('month', CAST(nr.review_time AS DATE)) AS month, nr.rating
  FROM new_reviews nr JOIN catalog_docs d ON nr.product_id = d.product_id)
SELECT category, CAST(month AS DATE) AS month, count(*) AS reviews, avg(rating)::DOUBLE AS avg_rating
FROM (SELECT * FROM e WHERE month IS NOT NULL UNION ALL SELECT * FROM n) GROUP BY ALL
