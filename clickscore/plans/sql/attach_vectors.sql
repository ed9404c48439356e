-- History rows joined to their v1 vector on the exact product id text.
-- DuckDB over the tables registered as views under their own names.
WITH vec AS (
  SELECT word, any_value(vector) AS vector
  FROM product_vectors WHERE version = 'v1' GROUP BY word
),
norm AS (
  SELECT word, list_reduce(list_transform(vector, lambda x: abs(x)), lambda a, b: a + b) AS l1 FROM vec
)
SELECT h.line_no, h.user_session, h.event_type, h.product_id, h.price, v.vector
FROM event_history h JOIN vec v ON h.product_id = v.word
