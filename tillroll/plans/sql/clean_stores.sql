WITH stores AS (
  SELECT DISTINCT ON (store_id) store_id, store_name, location FROM (
    SELECT nullif(trim(store_id), '') AS store_id, nullif(trim(store_name), '') AS store_name,
           array_to_string(list_transform(string_split(lower(nullif(trim(location), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS location, loaded_at, line_no, source_file
    FROM store_raw) s
  WHERE store_id IS NOT NULL
  ORDER BY store_id, loaded_at DESC, line_no DESC, source_file DESC
)
SELECT * FROM stores
