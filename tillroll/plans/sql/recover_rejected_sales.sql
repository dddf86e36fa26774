WITH as_sent AS ({common/cleaned_tables} SELECT transaction_id FROM sales),
trimmed AS ({common/cleaned_tables}
  SELECT *, regexp_replace(p_txt, '^\$', '') AS p,
         regexp_replace(regexp_replace(d_txt, ' [0-9]{2}:[0-9]{2}:[0-9]{2}$', ''), '\b([0-9])\b', '0\1', 'g') AS d,
         list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                       lower(regexp_extract(d_txt, '^([A-Za-z]{3}) ', 1))) AS m
  FROM checked),
repaired AS (
  SELECT transaction_id, store_id, product_id, source_file, line_no, loaded_at,
         CASE WHEN t_qty IS NULL THEN regexp_replace(q_txt, '^([+-]?[0-9]+)\.0+$', '\1') ELSE quantity END AS quantity,
         CASE WHEN t_price IS NOT NULL THEN price
              WHEN regexp_full_match(p, '[0-9]+,[0-9]{2}') THEN replace(p, ',', '.')
              WHEN regexp_full_match(p, '[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN replace(p, ',', '') ELSE p END AS price,
         CASE WHEN t_date IS NOT NULL THEN transaction_date
              WHEN m > 0 THEN strftime(make_date(2000, m::INTEGER, 1), '%B') || d[4:] ELSE d END AS transaction_date
  FROM trimmed
)
SELECT * FROM (WITH txn_raw AS (SELECT * FROM repaired) SELECT * FROM ({common/cleaned_tables} SELECT * FROM sales))
WHERE transaction_id NOT IN (SELECT transaction_id FROM as_sent)
