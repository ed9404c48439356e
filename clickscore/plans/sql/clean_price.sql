-- Price as a 32-bit float; null, unparsable and NaN give 0.
-- DuckDB over the tables registered as views under their own names.
SELECT line_no, price, coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val FROM event_history
