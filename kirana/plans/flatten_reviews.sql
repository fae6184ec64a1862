SELECT product_id, name, category, position::INTEGER AS position, r.user_id, r.username, r.rating, r.comment,
       CAST(CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(r.date, '%Y-%m-%d') END AS DATE) AS review_date
FROM (SELECT product_id, name, category, unnest(range(1, len(reviews) + 1)) AS position, unnest(reviews) AS r
      FROM catalog_docs WHERE len(reviews) > 0)
