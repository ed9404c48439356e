-- 1 when a session has a purchase row, else 0.
-- DuckDB over the tables registered as views under their own names.
WITH hist AS (
  SELECT line_no, event_time, event_type, product_id, price, user_session,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts,
         coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val
  FROM event_history WHERE product_id IS NOT NULL
)
SELECT user_session, CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS label
FROM hist GROUP BY user_session
