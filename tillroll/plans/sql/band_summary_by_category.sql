WITH t AS (
  SELECT *,
    nullif(trim(transaction_id), '') AS t_tid,
    nullif(trim(store_id), '') AS t_sid,
    nullif(trim(product_id), '') AS t_pid,
    nullif(trim(quantity), '') AS q_txt,
    nullif(trim(transaction_date), '') AS d_txt,
    nullif(trim(price), '') AS p_txt
  FROM txn_raw
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(q_txt, '[+-]?[0-9]+') THEN try_cast(q_txt AS INTEGER) END AS t_qty,
    CASE WHEN regexp_full_match(p_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(p_txt AS DECIMAL(12,2)) END AS t_price,
    CASE
      WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d_txt, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(d_txt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_cast(substr(d_txt, 1, 2) AS INTEGER) > 12 THEN try_strptime(d_txt, '%d-%m-%Y')::DATE
      WHEN regexp_full_match(d_txt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(d_txt, '%m-%d-%Y')::DATE
      WHEN regexp_full_match(d_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_cast(substr(d_txt, 1, 2) AS INTEGER) > 12 THEN try_strptime(d_txt, '%d/%m/%Y')::DATE
      WHEN regexp_full_match(d_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(d_txt, '%m/%d/%Y')::DATE
      WHEN regexp_full_match(d_txt, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(d_txt, '%Y/%m/%d')::DATE
      WHEN regexp_full_match(d_txt, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(d_txt, '%B %d, %Y')::DATE
    END AS t_date
  FROM t
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN t_tid IS NULL THEN 'missing:transaction_id' END,
      CASE WHEN t_sid IS NULL THEN 'missing:store_id' END,
      CASE WHEN t_pid IS NULL THEN 'missing:product_id' END,
      CASE WHEN q_txt IS NULL THEN 'missing:quantity' WHEN t_qty IS NULL THEN 'invalid:quantity'
           WHEN t_qty <= 0 THEN 'range:quantity' END,
      CASE WHEN d_txt IS NULL THEN 'missing:transaction_date' WHEN t_date IS NULL THEN 'invalid:transaction_date' END,
      CASE WHEN p_txt IS NULL THEN 'missing:price' WHEN t_price IS NULL THEN 'invalid:price'
           WHEN t_price < 0 THEN 'range:price' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM typed
),
valid AS (
  SELECT t_tid AS transaction_id, t_sid AS store_id, t_pid AS product_id, t_qty AS quantity,
         t_date AS transaction_date, t_price AS price, source_file, line_no, loaded_at
  FROM checked WHERE len(reasons) = 0
),
sales AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, store_id, product_id, quantity, transaction_date, price
  FROM valid
  ORDER BY transaction_id, store_id, product_id, quantity, transaction_date, price
),
products AS (
  SELECT DISTINCT ON (product_id) product_id, product_name, category FROM (
    SELECT nullif(trim(product_id), '') AS product_id, nullif(trim(product_name), '') AS product_name,
           array_to_string(list_transform(string_split(lower(nullif(trim(category), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category, loaded_at, line_no, source_file
    FROM product_raw) p
  WHERE product_id IS NOT NULL
  ORDER BY product_id, loaded_at DESC, line_no DESC, source_file DESC
),
stores AS (
  SELECT DISTINCT ON (store_id) store_id, store_name, location FROM (
    SELECT nullif(trim(store_id), '') AS store_id, nullif(trim(store_name), '') AS store_name,
           array_to_string(list_transform(string_split(lower(nullif(trim(location), '')), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS location, loaded_at, line_no, source_file
    FROM store_raw) s
  WHERE store_id IS NOT NULL
  ORDER BY store_id, loaded_at DESC, line_no DESC, source_file DESC
),
enriched AS (
  SELECT s.transaction_id, st.store_name, st.location, p.product_name, p.category,
         s.quantity, s.transaction_date, s.price, s.store_id, s.product_id
  FROM sales s LEFT JOIN products p ON s.product_id = p.product_id
               LEFT JOIN stores st ON s.store_id = st.store_id
),
banded AS (SELECT *, CASE WHEN price IS NULL THEN NULL WHEN price < 20 THEN 'Low' WHEN price <= 100 THEN 'Medium' ELSE 'High' END AS price_category FROM enriched)
SELECT category, price_category, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(10,0)) * price) AS DECIMAL(38,2)) AS total_revenue FROM banded GROUP BY ALL
