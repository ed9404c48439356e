-- Cart value per one-minute window and session of the enriched landing lines.
-- DuckDB over the tables registered as views under their own names.
WITH vec AS (
  SELECT word, any_value(vector) AS vector
  FROM product_vectors WHERE version = 'v1' GROUP BY word
),
norm AS (
  SELECT word, list_reduce(list_transform(vector, lambda x: abs(x)), lambda a, b: a + b) AS l1 FROM vec
),
parsed AS (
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
),
enriched AS (
  SELECT t.*, n.l1 FROM typed t JOIN norm n ON t.product_id = n.word WHERE t.ts IS NOT NULL
),
feat AS (
  SELECT {'start': date_trunc('minute', ts), 'end': date_trunc('minute', ts) + INTERVAL 1 MINUTE} AS "window",
         user_session,
         CAST(coalesce(sum(CASE WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE CAST(0 AS DOUBLE) END), 0) AS DOUBLE) AS cart_value,
         count(*) AS depth,
         CAST(sum(l1 * CASE WHEN event_type = 'cart' THEN CAST(5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) AS DOUBLE) AS weighted_energy
  FROM enriched GROUP BY date_trunc('minute', ts), user_session
)
SELECT "window", user_session, cart_value FROM feat
