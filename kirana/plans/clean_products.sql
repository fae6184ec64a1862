-- after: loaded_tables
SELECT * FROM clean_products
