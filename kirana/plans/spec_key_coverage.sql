WITH d AS (SELECT category, count(*) AS docs FROM catalog_docs GROUP BY category),
k AS (SELECT category, e.key AS spec_key, count(*) AS documents, count(DISTINCT e.value) AS distinct_values
      FROM (SELECT category, unnest(map_entries(specifications)) AS e FROM catalog_docs) GROUP BY ALL)
SELECT k.category, k.spec_key, k.documents, k.documents / d.docs AS share, k.distinct_values
FROM k JOIN d ON k.category IS NOT DISTINCT FROM d.category
