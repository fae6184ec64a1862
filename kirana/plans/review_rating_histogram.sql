SELECT category, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY category) AS share
FROM (SELECT category, r.rating AS rating, count(*) AS reviews
      FROM (SELECT category, unnest(reviews) AS r FROM catalog_docs) GROUP BY ALL)
