WITH texts AS (
  SELECT product_id, UNNEST([name, category, subcategory] || COALESCE(tags, []) || COALESCE(map_values(specifications), [])) AS text FROM catalog_docs),
words AS (SELECT DISTINCT product_id, UNNEST(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM texts WHERE text IS NOT NULL),
weights AS (SELECT word, ln((SELECT COUNT(DISTINCT product_id) FROM catalog_docs) / CAST(COUNT(*) AS DOUBLE)) AS weight FROM words GROUP BY 1),
asked AS (
  SELECT DISTINCT search, UNNEST(regexp_extract_all(lower(search), '[\p{L}\p{Nd}]+')) AS word
  FROM (VALUES ('Wireless earbuds'), ('organic green tea'), ('running shoes for a gift')) AS s(search)),
scored AS (
  SELECT search, product_id, round(SUM(weight), 6) AS score
  FROM asked JOIN words USING (word) JOIN weights USING (word) GROUP BY 1, 2 HAVING round(SUM(weight), 6) > 0)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, product_id) AS rank, product_id,
  (SELECT MIN(name) FROM catalog_docs d WHERE d.product_id = s.product_id) AS name, score
FROM scored s QUALIFY row_number() OVER (PARTITION BY search ORDER BY score DESC, product_id) <= 10
