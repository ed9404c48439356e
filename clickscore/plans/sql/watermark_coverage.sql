-- Share of landing lines landing later than each candidate watermark delay.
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
),
lags AS (
  SELECT epoch_us(make_timestamp(CAST(regexp_extract(file_name, '^events_(\d+)_', 1) AS BIGINT) * 1000)) - epoch_us(ts) AS lag_us
  FROM typed WHERE ts IS NOT NULL AND regexp_extract(file_name, '^events_(\d+)_', 1) <> ''
),
delays AS (SELECT * FROM (VALUES (1), (5), (10), (20), (30), (60), (120), (180)) t(delay_minutes))
SELECT CAST(d.delay_minutes AS INTEGER) AS delay_minutes, (SELECT count(*) FROM lags) AS lines,
       count(l.lag_us) AS late_lines,
       CAST(count(l.lag_us) AS DOUBLE) / (SELECT count(*) FROM lags) AS late_share
FROM delays d LEFT JOIN lags l ON CAST(l.lag_us AS DOUBLE) / 1e6 > 60.0 * d.delay_minutes
GROUP BY d.delay_minutes
