SELECT category AS raw_category, array_to_string(list_transform(string_split(lower(nullif(trim(category), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS clean_category,
       count(*) AS line_count FROM product_raw GROUP BY category
