SELECT transaction_id, store_id, product_id, quantity, CASE
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND (try_cast(substr(x, 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(x, '%d-%m-%Y')::DATE
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(x, '%m-%d-%Y')::DATE
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND (try_cast(substr(x, 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(x, '%d/%m/%Y')::DATE
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(x, '%m/%d/%Y')::DATE
      WHEN regexp_full_match(x, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(x, '%Y/%m/%d')::DATE
      WHEN regexp_full_match(x, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(x, '%B %d, %Y')::DATE
    END AS transaction_date, price
FROM (SELECT *, transaction_date AS x FROM txn_raw) r
