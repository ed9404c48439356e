-- Purchase rate of scored daily (window, session) rows per intent bucket.
-- DuckDB over the tables registered as views under their own names.
WITH vec AS (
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
events AS (
  SELECT event_type, product_id, user_session, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts, coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val
  FROM event_history
),
joined AS (
  SELECT e.*, n.l1 FROM events e LEFT JOIN norm n ON e.product_id = n.word WHERE e.ts IS NOT NULL
),
feat AS (
  SELECT date_trunc('day', ts) AS ws, user_session,
         count(l1) AS depth,
         CAST(coalesce(sum(CASE WHEN l1 IS NULL THEN NULL WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE CAST(0 AS DOUBLE) END), 0) AS DOUBLE) AS cart_value,
         CAST(sum(l1 * CASE WHEN event_type = 'cart' THEN CAST(5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) AS DOUBLE) AS weighted_energy,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM joined GROUP BY date_trunc('day', ts), user_session HAVING count(l1) > 0
),
scored AS (
  SELECT f.*, round(1.0 / (1.0 + exp(-(c.b0 + c.cw * f.cart_value + c.ew * f.weighted_energy))), 4) AS intent_score
  FROM feat f CROSS JOIN coef c
),
bucketed AS (
  SELECT *, CASE WHEN intent_score >= 0.7 THEN 'HIGH' WHEN intent_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS intent_bucket
  FROM scored
)
SELECT intent_bucket, count(*) AS windows, CAST(sum(bought) AS BIGINT) AS purchasing,
       CAST(sum(bought) AS DOUBLE) / count(*) AS purchase_rate
FROM bucketed GROUP BY intent_bucket
