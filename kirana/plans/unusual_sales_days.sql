-- after: loaded_tables
, kind AS (SELECT source_product_id, MIN(category) AS category FROM clean_products GROUP BY 1),
counts AS (
  SELECT COALESCE(k.category, 'Unmatched') AS category, transaction_date AS day, COUNT(*) AS n
  FROM clean_sales s LEFT JOIN kind k ON s.source_product_id = k.source_product_id GROUP BY 1, 2),
calendar AS (
  SELECT category, CAST(UNNEST(generate_series(MIN(day)::TIMESTAMP, (SELECT MAX(day) FROM counts)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day, MIN(day) AS first_day
  FROM counts GROUP BY category),
filled AS (SELECT c.category, c.day, c.first_day, COALESCE(n, 0) AS sales FROM calendar c LEFT JOIN counts USING (category, day)),
compared AS (
  SELECT a.category, a.day, a.sales, median(CAST(b.sales AS DOUBLE)) AS expected
  FROM filled a JOIN filled b ON a.category = b.category AND b.day < a.day AND b.day >= a.day - 56 AND (a.day - b.day) % 7 = 0
  WHERE a.day >= a.first_day + 56 GROUP BY 1, 2, 3)
SELECT category, day, sales, expected,
  abs(sales - expected) >= 5 AND (sales >= 2 * expected OR sales <= expected / 2) AS unusual
FROM compared
