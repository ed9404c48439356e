-- The one-minute window of every landing line with a parsed time.
-- DuckDB over the tables registered as views under their own names.
WITH parsed AS (
  SELECT file_name, line_no,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event_time') END AS event_time,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.event_type') END AS event_type,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.product_id') END AS product_id,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.price') END AS price,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.user_session') END AS user_session
  FROM landing_lines
),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts, coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val FROM parsed
)
SELECT file_name, line_no, user_session,
       {'start': date_trunc('minute', ts), 'end': date_trunc('minute', ts) + INTERVAL 1 MINUTE} AS "window"
FROM typed WHERE ts IS NOT NULL
