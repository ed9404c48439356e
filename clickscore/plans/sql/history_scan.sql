-- The event history as text: line_no and the nine event fields.
-- DuckDB over the tables registered as views under their own names.
SELECT line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM event_history
