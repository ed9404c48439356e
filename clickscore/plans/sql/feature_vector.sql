-- The training set with features = [weighted_energy, cart_price_sum].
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
feat_rows AS (
  SELECT h.*, n.l1 FROM hist h JOIN norm n ON h.product_id = n.word
  WHERE h.event_type IS NOT NULL AND h.event_type <> 'purchase'
),
labels AS (
  SELECT user_session, CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS label
  FROM hist GROUP BY user_session
),
features AS (
  SELECT user_session, CAST(sum(l1 * CASE WHEN event_type = 'cart' THEN CAST(5 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) AS DOUBLE) AS weighted_energy, CAST(sum(CASE WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS DOUBLE) AS cart_price_sum FROM feat_rows GROUP BY user_session
),
training AS (
  SELECT f.user_session, f.weighted_energy, f.cart_price_sum, l.label
  FROM features f JOIN labels l ON f.user_session = l.user_session
)
SELECT *, [weighted_energy, cart_price_sum] AS features FROM training
