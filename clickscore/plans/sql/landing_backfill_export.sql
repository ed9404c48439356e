-- The exported landing files read back: the nine history fields.
-- DuckDB over the tables registered as views under their own names.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM event_history
