-- History rows with a product and a type other than 'purchase'.
-- DuckDB over the tables registered as views under their own names.
SELECT line_no, event_time, event_type, product_id, price, user_session FROM event_history
WHERE product_id IS NOT NULL AND event_type IS NOT NULL AND event_type <> 'purchase'
