WITH l AS (
  SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_name), '') AS product_name,
         array_to_string(list_transform(string_split(lower(nullif(trim(category), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category, loaded_at, line_no, source_file
  FROM product_raw WHERE nullif(trim(product_id), '') IS NOT NULL),
cur AS (SELECT DISTINCT ON (product_id) product_id, product_name, category FROM l
        ORDER BY product_id, loaded_at DESC, line_no DESC, source_file DESC),
span AS (SELECT product_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS updated_at FROM l GROUP BY product_id)
SELECT cur.*, span.first_loaded_at, span.updated_at FROM cur JOIN span USING (product_id)
