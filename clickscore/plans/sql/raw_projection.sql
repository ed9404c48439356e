-- The five raw event fields of every history row.
-- DuckDB over the tables registered as views under their own names.
SELECT event_time, event_type, product_id, price, user_session FROM event_history
