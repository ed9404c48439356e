-- Each landing line under the first reason it does not reach Gold.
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
  SELECT p.*, CASE WHEN regexp_full_match(p.event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(p.event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts, v.word AS known,
         (SELECT NOT json_valid(l.body)) AS malformed
  FROM parsed p
  JOIN landing_lines l ON p.file_name = l.file_name AND p.line_no = l.line_no
  LEFT JOIN vec v ON p.product_id = v.word
),
reasons AS (
  SELECT CASE WHEN malformed THEN 'malformed' WHEN ts IS NULL THEN 'bad_time'
              WHEN product_id IS NULL THEN 'null_product' WHEN known IS NULL THEN 'unknown_product'
              ELSE 'scored' END AS reason
  FROM typed
),
names AS (
  SELECT * FROM (VALUES ('malformed'), ('bad_time'), ('null_product'), ('unknown_product'), ('scored')) t(reason)
)
SELECT n.reason, count(r.reason) AS lines FROM names n LEFT JOIN reasons r ON n.reason = r.reason GROUP BY n.reason
