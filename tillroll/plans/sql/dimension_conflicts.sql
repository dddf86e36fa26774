SELECT 'product' AS dimension, key, count(*) AS versions, sum(n) AS lines,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM (SELECT nullif(trim(product_id), '') AS key, nullif(trim(product_name), '') AS a, nullif(trim(category), '') AS b,
             count(*) AS n, min(loaded_at) AS f, max(loaded_at) AS l
      FROM product_raw WHERE nullif(trim(product_id), '') IS NOT NULL GROUP BY ALL) v
GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT 'store' AS dimension, key, count(*) AS versions, sum(n) AS lines,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM (SELECT nullif(trim(store_id), '') AS key, nullif(trim(store_name), '') AS a, nullif(trim(location), '') AS b,
             count(*) AS n, min(loaded_at) AS f, max(loaded_at) AS l
      FROM store_raw WHERE nullif(trim(store_id), '') IS NOT NULL GROUP BY ALL) v
GROUP BY key HAVING count(*) > 1
