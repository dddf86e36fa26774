WITH l AS (
  SELECT nullif(trim(store_id), '') AS store_id, nullif(trim(store_name), '') AS store_name,
         array_to_string(list_transform(string_split(lower(nullif(trim(location), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS location, loaded_at, line_no, source_file
  FROM store_raw WHERE nullif(trim(store_id), '') IS NOT NULL),
m AS (
  SELECT *, row_number() OVER w AS rn, lag(store_name) OVER w AS pn, lag(location) OVER w AS pa
  FROM l WINDOW w AS (PARTITION BY store_id ORDER BY loaded_at, line_no, source_file)),
s AS (
  SELECT * FROM m WHERE rn = 1 OR store_name IS DISTINCT FROM pn OR location IS DISTINCT FROM pa)
SELECT store_id, store_name, location, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY store_id ORDER BY loaded_at, line_no, source_file)
