WITH v AS (SELECT nullif(trim(store_id), '') AS store_id, trim(transaction_date) AS x FROM txn_raw),
c AS (SELECT store_id, CASE
      WHEN x IS NULL OR x = '' THEN 'missing'
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CASE WHEN try_strptime(x, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_cast(substr(x, 1, 2) AS INTEGER) > 12 THEN CASE WHEN try_strptime(x, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CASE WHEN try_strptime(x, '%m-%d-%Y') IS NOT NULL THEN 'MM-dd-yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_cast(substr(x, 1, 2) AS INTEGER) > 12 THEN CASE WHEN try_strptime(x, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CASE WHEN try_strptime(x, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CASE WHEN try_strptime(x, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/MM/dd' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN CASE WHEN try_strptime(x, '%B %d, %Y') IS NOT NULL THEN 'MMMM dd, yyyy' ELSE 'invalid' END
      ELSE 'invalid' END AS date_format, count(*) AS line_count
      FROM v WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT store_id, date_format, line_count,
       CAST(line_count AS DOUBLE) / sum(line_count) OVER (PARTITION BY store_id) AS share FROM c
