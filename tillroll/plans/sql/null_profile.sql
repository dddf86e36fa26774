SELECT 'txn_raw' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(transaction_id) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'store_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE store_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(store_id) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(product_id) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE quantity IS NULL) AS null_count, count(*) FILTER (WHERE trim(quantity) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'transaction_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, count(*) FILTER (WHERE trim(transaction_date) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS null_count, count(*) FILTER (WHERE trim(price) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(*) FILTER (WHERE trim(source_file) = '') AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'line_no' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE line_no IS NULL) AS null_count, 0 AS blank_count FROM txn_raw
UNION ALL
SELECT 'txn_raw' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, 0 AS blank_count FROM txn_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(product_id) = '') AS blank_count FROM product_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(*) FILTER (WHERE trim(product_name) = '') AS blank_count FROM product_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS null_count, count(*) FILTER (WHERE trim(category) = '') AS blank_count FROM product_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(*) FILTER (WHERE trim(source_file) = '') AS blank_count FROM product_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'line_no' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE line_no IS NULL) AS null_count, 0 AS blank_count FROM product_raw
UNION ALL
SELECT 'product_raw' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, 0 AS blank_count FROM product_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'store_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE store_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(store_id) = '') AS blank_count FROM store_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'store_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE store_name IS NULL) AS null_count, count(*) FILTER (WHERE trim(store_name) = '') AS blank_count FROM store_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE location IS NULL) AS null_count, count(*) FILTER (WHERE trim(location) = '') AS blank_count FROM store_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(*) FILTER (WHERE trim(source_file) = '') AS blank_count FROM store_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'line_no' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE line_no IS NULL) AS null_count, 0 AS blank_count FROM store_raw
UNION ALL
SELECT 'store_raw' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, 0 AS blank_count FROM store_raw
