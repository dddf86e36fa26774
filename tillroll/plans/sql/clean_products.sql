WITH products AS (
  SELECT DISTINCT ON (product_id) product_id, product_name, category FROM (
    SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_name), '') AS product_name,
           array_to_string(list_transform(string_split(lower(nullif(trim(category), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category, loaded_at, line_no, source_file
    FROM product_raw) p
  WHERE product_id IS NOT NULL
  ORDER BY product_id, loaded_at DESC, line_no DESC, source_file DESC
)
SELECT * FROM products
