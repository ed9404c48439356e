-- Sessions split by the first digit of their MD5 and scored with v1 (A) or v2 (B), one-minute windows.
-- DuckDB over the tables registered as views under their own names.
WITH hist AS (
  SELECT line_no, event_time, event_type, product_id, price, user_session,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts,
         coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val
  FROM event_history WHERE product_id IS NOT NULL
    AND user_session IS NOT NULL
),
sided AS (SELECT *, CASE WHEN md5(user_session)[1] <= '7' THEN 'A' ELSE 'B' END AS side FROM hist),
norm AS (
  SELECT word, CASE version WHEN 'v1' THEN 'A' ELSE 'B' END AS side,
         list_reduce(list_transform(any_value(vector), lambda x: abs(x)), lambda a, b: a + b) AS l1
  FROM product_vectors WHERE version IN ('v1', 'v2') GROUP BY word, version
),
coef AS (
  SELECT CASE version WHEN 'v1' THEN 'A' ELSE 'B' END AS side,
         CASE WHEN energy_w < 0.05 THEN -3.0::DOUBLE ELSE intercept END AS b0,
         CASE WHEN energy_w < 0.05 THEN 0.005::DOUBLE ELSE cart_price_w END AS cw,
         CASE WHEN energy_w < 0.05 THEN 0.05::DOUBLE ELSE energy_w END AS ew
  FROM model_coeffs WHERE version IN ('v1', 'v2')
),
feat AS (
  SELECT s.side, user_session,
         sum(CASE WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE 0.0::DOUBLE END) AS cart,
         sum(l1 * CASE WHEN event_type = 'cart' THEN 5.0::DOUBLE ELSE 1.0::DOUBLE END) AS energy
  FROM sided s JOIN norm n ON product_id = word AND s.side = n.side
  WHERE ts IS NOT NULL GROUP BY s.side, user_session, date_trunc('minute', ts)
),
best AS (
  SELECT user_session, max(round(1.0 / (1.0 + exp(-(b0 + cw * cart + ew * energy))), 4)) AS score
  FROM feat JOIN coef USING (side) GROUP BY user_session
),
enrolled AS (
  SELECT side, user_session, coalesce(bool_or(event_type = 'purchase'), false) AS bought
  FROM sided GROUP BY side, user_session HAVING coalesce(bool_or(event_type <> 'purchase'), false)
),
counts AS (
  SELECT side AS strategy, count(*) AS sessions, count(*) FILTER (score >= 0.7) AS discounted,
         count(*) FILTER (score >= 0.4 AND score < 0.7) AS emailed, count(*) FILTER (bought) AS buyers
  FROM enrolled LEFT JOIN best USING (user_session) GROUP BY side
),
rates AS (SELECT *, buyers / sessions AS conversion_rate FROM counts),
test AS (
  SELECT (b.conversion_rate - a.conversion_rate)
         / nullif(sqrt(r * (1 - r) * (1 / a.sessions + 1 / b.sessions)), 0) AS z_score
  FROM (SELECT *, (SELECT sum(buyers) / sum(sessions) FROM rates) AS r FROM rates WHERE strategy = 'A') a
  JOIN rates b ON b.strategy = 'B'
)
SELECT strategy, sessions, discounted, emailed, buyers, conversion_rate, (SELECT z_score FROM test) AS z_score FROM rates
