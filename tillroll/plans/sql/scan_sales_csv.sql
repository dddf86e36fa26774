SELECT transaction_id, store_id, product_id, quantity, transaction_date, price FROM txn_raw
