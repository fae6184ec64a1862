SELECT category, tag, count(*) AS documents
FROM (SELECT category, unnest(list_distinct(tags)) AS tag FROM catalog_docs) GROUP BY ALL
