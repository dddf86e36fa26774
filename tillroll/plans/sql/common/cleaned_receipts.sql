WITH t AS (
  SELECT nullif(trim(receipt_id), '') AS receipt_id, nullif(trim(item_no), '') AS item_no,
         nullif(trim(store_id), '') AS store_id, nullif(trim(product_id), '') AS product_id,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(transaction_date), '%Y-%m-%d')::DATE END AS transaction_date,
         CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(price) AS DECIMAL(12,2)) END AS price,
         source_file, line_no, loaded_at
  FROM receipt_raw
),
receipts AS (
  SELECT DISTINCT ON (receipt_id, item_no) receipt_id, item_no, store_id, product_id, quantity, transaction_date, price
  FROM t
  WHERE receipt_id IS NOT NULL AND item_no IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND transaction_date IS NOT NULL AND price >= 0
  ORDER BY receipt_id, item_no, loaded_at DESC, source_file DESC, line_no DESC
)
