SELECT DISTINCT ON (transaction_id) transaction_id, store_id, product_id, quantity, transaction_date, price
FROM txn_raw
ORDER BY transaction_id, store_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST,
         transaction_date NULLS LAST, price NULLS LAST
