{common/cleaned_tables},
days AS (
  SELECT DISTINCT ON (transaction_id, loaded_at::DATE) loaded_at::DATE AS delivery_date, *
  FROM valid ORDER BY transaction_id, loaded_at::DATE, loaded_at DESC, source_file DESC, line_no DESC
),
compared AS (
  SELECT *, row(store_id, product_id, quantity, transaction_date, price) AS now, lag(now) OVER w AS before,
         row_number() OVER w AS nth
  FROM days WINDOW w AS (PARTITION BY transaction_id ORDER BY delivery_date)
)
SELECT delivery_date, CASE WHEN nth = 1 THEN 'insert' ELSE 'update' END AS change_type,
       transaction_id, store_id, product_id, quantity, transaction_date, price
FROM compared WHERE nth = 1 OR now <> before
