-- The v2 vectors read back from their saved location.
-- DuckDB over the tables registered as views under their own names.
SELECT word, any_value(vector) AS vector FROM product_vectors WHERE version = 'v2' GROUP BY word
