-- Interaction weight of every history row.
-- DuckDB over the tables registered as views under their own names.
SELECT line_no, event_type, CASE WHEN event_type = 'cart' THEN CAST(5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END AS action_weight
FROM event_history
