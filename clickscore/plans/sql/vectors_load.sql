-- The v1 vectors as (word, prod_vec).
-- DuckDB over the tables registered as views under their own names.
SELECT word, any_value(vector) AS prod_vec FROM product_vectors WHERE version = 'v1' GROUP BY word
