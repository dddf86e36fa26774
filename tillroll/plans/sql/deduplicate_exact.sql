SELECT DISTINCT * FROM txn_raw
