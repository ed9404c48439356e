-- Parsed event time of every history row; any other text gives null.
-- DuckDB over the tables registered as views under their own names.
SELECT line_no, event_time, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts FROM event_history
