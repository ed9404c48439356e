-- The stored v1 coefficients.
-- DuckDB over the tables registered as views under their own names.
SELECT version, energy_w, cart_price_w, intercept FROM model_coeffs WHERE version = 'v1'
