SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (store_id, product_id, quantity, transaction_date, price)) AS variants
FROM txn_raw GROUP BY transaction_id HAVING count(*) > 1
