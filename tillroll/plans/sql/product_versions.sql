WITH l AS (
  SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_name), '') AS product_name,
         array_to_string(list_transform(string_split(lower(nullif(trim(category), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category, loaded_at, line_no, source_file
  FROM product_raw WHERE nullif(trim(product_id), '') IS NOT NULL),
m AS (
  SELECT *, row_number() OVER w AS rn,
         lag(product_name) OVER w AS pn, lag(category) OVER w AS pc
  FROM l WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at, line_no, source_file)),
s AS (
  SELECT * FROM m WHERE rn = 1 OR product_name IS DISTINCT FROM pn OR category IS DISTINCT FROM pc)
SELECT product_id, product_name, category, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at, line_no, source_file)
