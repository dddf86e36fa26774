WITH v AS (SELECT trim(quantity) AS q, trim(transaction_date) AS x, trim(price) AS p FROM txn_raw),
labels AS (
  SELECT 'quantity' AS column_name,
         CASE WHEN q IS NULL OR q = '' THEN 'missing'
              WHEN regexp_full_match(q, '[+-]?[0-9]+') AND try_cast(q AS INTEGER) IS NOT NULL THEN 'valid'
              ELSE 'invalid' END AS format, false AS ambiguous FROM v
  UNION ALL
  SELECT 'transaction_date', CASE
      WHEN x IS NULL OR x = '' THEN 'missing'
      WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CASE WHEN try_strptime(x, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_cast(substr(x, 1, 2) AS INTEGER) > 12 THEN CASE WHEN try_strptime(x, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CASE WHEN try_strptime(x, '%m-%d-%Y') IS NOT NULL THEN 'MM-dd-yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_cast(substr(x, 1, 2) AS INTEGER) > 12 THEN CASE WHEN try_strptime(x, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CASE WHEN try_strptime(x, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CASE WHEN try_strptime(x, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/MM/dd' ELSE 'invalid' END
      WHEN regexp_full_match(x, '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN CASE WHEN try_strptime(x, '%B %d, %Y') IS NOT NULL THEN 'MMMM dd, yyyy' ELSE 'invalid' END
      ELSE 'invalid' END, coalesce((regexp_full_match(x, '(0[1-9]|1[0-2])-(0[1-9]|1[0-2])-[0-9]{4}') OR regexp_full_match(x, '(0[1-9]|1[0-2])/(0[1-9]|1[0-2])/[0-9]{4}')) AND substr(x, 1, 2) <> substr(x, 4, 2), false) FROM v
  UNION ALL
  SELECT 'price',
         CASE WHEN p IS NULL OR p = '' THEN 'missing'
              WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') AND try_cast(p AS DECIMAL(12,2)) IS NOT NULL THEN 'valid'
              ELSE 'invalid' END, false FROM v
)
SELECT column_name, format, count(*) AS row_count,
       count(*) FILTER (WHERE ambiguous AND format IN ('MM-dd-yyyy', 'MM/dd/yyyy')) AS ambiguous_count
FROM labels GROUP BY column_name, format
