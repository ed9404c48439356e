-- Product ids on at least two history rows.
-- DuckDB over the tables registered as views under their own names.
SELECT product_id AS word, count(*) AS occurrences FROM event_history WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 2
