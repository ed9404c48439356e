-- Scored one-minute windows per session of the event history (v1, demo).
-- DuckDB over the tables registered as views under their own names.
WITH hist AS (
  SELECT line_no, event_time, event_type, product_id, price, user_session,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts,
         coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val
  FROM event_history WHERE product_id IS NOT NULL
),
vec AS (
  SELECT word, any_value(vector) AS vector
  FROM product_vectors WHERE version = 'v1' GROUP BY word
),
norm AS (
  SELECT word, list_reduce(list_transform(vector, lambda x: abs(x)), lambda a, b: a + b) AS l1 FROM vec
),
coef AS (
  SELECT CAST(CASE WHEN energy_w < 0.05 THEN -3.0 ELSE intercept END AS DOUBLE) AS b0,
         CAST(CASE WHEN energy_w < 0.05 THEN 0.005 ELSE cart_price_w END AS DOUBLE) AS cw,
         CAST(CASE WHEN energy_w < 0.05 THEN 0.05 ELSE energy_w END AS DOUBLE) AS ew
  FROM model_coeffs WHERE version = 'v1'
),
enriched AS (
  SELECT h.*, n.l1 FROM hist h JOIN norm n ON h.product_id = n.word WHERE h.ts IS NOT NULL
),
feat AS (
  SELECT {'start': date_trunc('minute', ts), 'end': date_trunc('minute', ts) + INTERVAL 1 MINUTE} AS "window",
         user_session,
         CAST(coalesce(sum(CASE WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE CAST(0 AS DOUBLE) END), 0) AS DOUBLE) AS cart_value,
         count(*) AS depth,
         CAST(sum(l1 * CASE WHEN event_type = 'cart' THEN CAST(5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) AS DOUBLE) AS weighted_energy
  FROM enriched GROUP BY date_trunc('minute', ts), user_session
),
scored AS (
  SELECT f.*, c.b0 + c.cw * f.cart_value + c.ew * f.weighted_energy AS raw_logit FROM feat f CROSS JOIN coef c
),
rounded AS (
  SELECT *, round(1.0 / (1.0 + exp(-raw_logit)), 4) AS intent_score FROM scored
),
gold AS (
  SELECT "window", user_session, cart_value, depth, intent_score,
         CASE WHEN intent_score >= 0.7 THEN 'HIGH' WHEN intent_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS intent_bucket,
         CASE WHEN intent_score >= 0.7 THEN 'PUSH_DISCOUNT' WHEN intent_score >= 0.4 THEN 'EMAIL_NUDGE' ELSE 'LOG_ONLY' END
           AS next_best_action
  FROM rounded
)
SELECT * FROM gold
