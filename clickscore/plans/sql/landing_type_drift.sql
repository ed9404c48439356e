-- Per landing file: lines, malformed, float-written product ids, text prices.
-- DuckDB over the tables registered as views under their own names.
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE NOT json_valid(body)) AS malformed,
       count(*) FILTER (WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.product_id') END = 'DOUBLE')
         AS float_product_ids,
       count(*) FILTER (WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.price') END = 'VARCHAR') AS text_prices
FROM landing_lines GROUP BY file_name
