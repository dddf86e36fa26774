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
arrival AS (SELECT transaction_id, min(loaded_at) AS sale_arrival FROM valid GROUP BY transaction_id),
pfirst AS (SELECT nullif(trim(product_id), '') AS k, min(loaded_at) AS first_seen FROM product_raw GROUP BY 1),
sfirst AS (SELECT nullif(trim(store_id), '') AS k, min(loaded_at) AS first_seen FROM store_raw GROUP BY 1)
SELECT s.transaction_id, 'store' AS dimension, s.store_id AS key, a.sale_arrival, f.first_seen
FROM sales s JOIN arrival a USING (transaction_id) JOIN sfirst f ON f.k = s.store_id WHERE f.first_seen > a.sale_arrival
UNION ALL
SELECT s.transaction_id, 'product', s.product_id, a.sale_arrival, f.first_seen
FROM sales s JOIN arrival a USING (transaction_id) JOIN pfirst f ON f.k = s.product_id WHERE f.first_seen > a.sale_arrival
