SELECT name, price, stock FROM catalog_docs
WHERE category = 'Electronics' AND price IS NOT NULL AND price < 50000
