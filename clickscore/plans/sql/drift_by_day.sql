-- Largest distance between each live day's session features and those of the training period (v1 vectors).
-- DuckDB over the tables registered as views under their own names.
WITH events AS (
  SELECT 'training' AS part, event_time, event_type, product_id, price, user_session FROM event_history
  UNION ALL
  SELECT 'live', event_time, event_type, product_id, price, user_session FROM live_events
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts,
         coalesce(CASE WHEN isnan(try_cast(price AS FLOAT)) THEN NULL ELSE try_cast(price AS FLOAT) END, CAST(0 AS FLOAT)) AS price_val
  FROM events WHERE event_type <> 'purchase' AND user_session IS NOT NULL
),
norm AS (
  SELECT word, list_reduce(list_transform(any_value(vector), lambda x: abs(x)), lambda a, b: a + b) AS l1
  FROM product_vectors WHERE version = 'v1' GROUP BY word
),
groups AS (
  SELECT part, CAST(ts AS DATE) AS day,
         round(sum(l1 * CASE WHEN event_type = 'cart' THEN 5.0::DOUBLE ELSE 1.0::DOUBLE END), 4) AS weighted_energy,
         round(sum(CASE WHEN event_type = 'cart' THEN CAST(price_val AS DOUBLE) ELSE 0.0::DOUBLE END), 4) AS cart_price_sum
  FROM typed JOIN norm ON product_id = word WHERE ts IS NOT NULL GROUP BY part, CAST(ts AS DATE), user_session
),
long AS (
  SELECT part, day, 'weighted_energy' AS feature, weighted_energy AS value FROM groups
  UNION ALL
  SELECT part, day, 'cart_price_sum', cart_price_sum FROM groups
),
stats AS (
  SELECT day, feature, count(*) AS sessions, avg(value) AS mean, stddev_samp(value) AS spread
  FROM long WHERE part = 'live' GROUP BY day, feature
),
whole AS (
  SELECT feature, count(*) AS n, avg(value) AS training_mean, stddev_samp(value) AS training_spread
  FROM long WHERE part = 'training' GROUP BY feature
),
points AS (
  SELECT s.day, v.feature, v.value, s.sessions,
         (SELECT count(*) FROM long l WHERE l.part = 'live' AND l.day = s.day AND l.feature = v.feature AND l.value = v.value) AS here,
         v.trained
  FROM (SELECT feature, value, count(*) FILTER (part = 'training') AS trained FROM long GROUP BY feature, value) v
  JOIN stats s ON s.feature = v.feature
),
shares AS (
  SELECT day, feature,
         sum(here) OVER w / sessions AS live_share,
         sum(trained) OVER w / sum(trained) OVER (PARTITION BY day, feature) AS training_share
  FROM points WINDOW w AS (PARTITION BY day, feature ORDER BY value)
),
furthest AS (SELECT day, feature, max(abs(live_share - training_share)) AS distance FROM shares GROUP BY day, feature)
SELECT day, feature, sessions, mean, spread, training_mean, training_spread, distance, distance > 0.1 AS drift
FROM stats JOIN whole USING (feature) JOIN furthest USING (day, feature)
