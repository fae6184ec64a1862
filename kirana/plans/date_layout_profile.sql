-- after: loaded_tables
, v AS (
  SELECT 'customers_raw' AS feed, CASE WHEN registration_date IN (SELECT t FROM tok) THEN NULL ELSE registration_date END AS s FROM customers_raw
  UNION ALL
  SELECT 'sales_raw', CASE WHEN transaction_date IN (SELECT t FROM tok) THEN NULL ELSE transaction_date END FROM sales_raw)
SELECT feed,
  CASE WHEN s IS NULL THEN 'missing'
       WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-M-d'
       WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(s, '%m/%d/%Y') IS NOT NULL THEN 'M/d/yyyy'
       WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND try_strptime(s, '%m-%d-%Y') IS NOT NULL THEN 'M-d-yyyy'
       WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(s, '%d/%m/%Y') IS NOT NULL THEN 'd/M/yyyy'
       WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND try_strptime(s, '%d-%m-%Y') IS NOT NULL THEN 'd-M-yyyy'
       ELSE 'invalid' END AS layout,
  count(*) AS values_count,
  CAST(sum(CASE WHEN s IS NULL THEN 0
                WHEN (regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'))
                 AND CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) BETWEEN 1 AND 12
                 AND CAST(regexp_extract(s, '^[0-9]+[/-]([0-9]+)', 1) AS INTEGER) BETWEEN 1 AND 12
                 AND CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) <> CAST(regexp_extract(s, '^[0-9]+[/-]([0-9]+)', 1) AS INTEGER)
                THEN 1 ELSE 0 END) AS BIGINT) AS ambiguous
FROM v GROUP BY 1, 2
