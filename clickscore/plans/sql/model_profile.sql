-- Effective coefficients per version under the trained and demo profiles.
-- DuckDB over the tables registered as views under their own names.
SELECT version, 'trained' AS profile, intercept, energy_w, cart_price_w FROM model_coeffs
UNION ALL
SELECT version, 'demo',
       CASE WHEN energy_w < 0.05 THEN CAST(-3.0 AS DOUBLE) ELSE intercept END,
       CASE WHEN energy_w < 0.05 THEN CAST(0.05 AS DOUBLE) ELSE energy_w END,
       CASE WHEN energy_w < 0.05 THEN CAST(0.005 AS DOUBLE) ELSE cart_price_w END
FROM model_coeffs
