WITH p AS (
  SELECT DISTINCT product_id, list_distinct(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+')) AS w FROM products_raw
  WHERE product_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>')),
c AS (SELECT DISTINCT product_id, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS w FROM catalog_docs),
pairs AS (
  SELECT p.product_id AS source_product_id, c.product_id AS catalog_product_id,
    len(list_intersect(p.w, c.w)) / CAST(len(p.w) + len(c.w) - len(list_intersect(p.w, c.w)) AS DOUBLE) AS similarity
  FROM p, c WHERE len(p.w) > 0 AND len(c.w) > 0)
SELECT * FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY source_product_id ORDER BY similarity DESC, catalog_product_id) = 1
