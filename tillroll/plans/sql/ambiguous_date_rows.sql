SELECT transaction_id, store_id, x AS date_text,
       make_date(CAST(substr(x, 7, 4) AS INTEGER), CAST(substr(x, 1, 2) AS INTEGER), CAST(substr(x, 4, 2) AS INTEGER)) AS month_first,
       make_date(CAST(substr(x, 7, 4) AS INTEGER), CAST(substr(x, 4, 2) AS INTEGER), CAST(substr(x, 1, 2) AS INTEGER)) AS day_first
FROM (SELECT transaction_id, store_id, trim(transaction_date) AS x FROM txn_raw) r
WHERE coalesce((regexp_full_match(x, '(0[1-9]|1[0-2])-(0[1-9]|1[0-2])-[0-9]{4}') OR regexp_full_match(x, '(0[1-9]|1[0-2])/(0[1-9]|1[0-2])/[0-9]{4}')) AND substr(x, 1, 2) <> substr(x, 4, 2), false)
