{common/cleaned_tables},
arrivals AS (SELECT t_tid, min(loaded_at)::DATE AS arrival FROM checked WHERE t_tid IS NOT NULL GROUP BY t_tid),
readings AS (
  SELECT t_tid AS transaction_id, t_sid AS store_id, t_pid AS product_id, t_qty AS quantity, t_date, t_price AS price, arrival,
         CASE WHEN regexp_full_match(d_txt, '(0[1-9]|1[0-2])([-/])(0[1-9]|1[0-2])[-/][0-9]{4}') AND d_txt[1:2] <> d_txt[4:5] AND d_txt[3] = d_txt[6]
              THEN make_date(d_txt[7:10]::INTEGER, d_txt[4:5]::INTEGER, d_txt[1:2]::INTEGER) END AS day_first
  FROM checked JOIN arrivals USING (t_tid) WHERE len(reasons) = 0
),
dated AS (
  SELECT * EXCLUDE (t_date, day_first, arrival),
         CASE WHEN day_first <= arrival AND (t_date > arrival OR day_first > t_date) THEN day_first ELSE t_date END AS transaction_date
  FROM readings
)
SELECT DISTINCT ON (transaction_id) transaction_id, store_id, product_id, quantity, transaction_date, price
FROM dated ORDER BY transaction_id, store_id, product_id, quantity, transaction_date, price
