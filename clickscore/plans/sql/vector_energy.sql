-- L1 norm of every product vector row.
-- DuckDB over the tables registered as views under their own names.
SELECT word, version, list_reduce(list_transform(vector, lambda x: abs(x)), lambda a, b: a + b) AS l1_norm FROM product_vectors
