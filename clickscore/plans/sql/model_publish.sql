-- The v2 vectors and coefficients published under the new version v4.
-- DuckDB over the tables registered as views under their own names.
WITH vec AS (SELECT word, any_value(vector) AS vector FROM product_vectors WHERE version = 'v2' GROUP BY word)
SELECT 'v4' AS version, v.word, v.vector, c.energy_w, c.cart_price_w, c.intercept
FROM vec v CROSS JOIN (SELECT * FROM model_coeffs WHERE version = 'v2') c
