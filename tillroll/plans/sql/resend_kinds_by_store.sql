WITH pos AS (
  SELECT transaction_id, source_file, line_no, count(*) AS copies, min(loaded_at) AS arrived,
         first(store_id) AS s, first(product_id) AS p, first(quantity) AS q,
         first(transaction_date) AS d, first(price) AS pr
  FROM txn_raw GROUP BY transaction_id, source_file, line_no),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived, source_file, line_no) AS rn FROM pos),
orig AS (SELECT * FROM ranked WHERE rn = 1),
pairs AS (
  SELECT r.*, o.s AS os, o.p AS op, o.q AS oq, o.d AS od, o.pr AS opr
  FROM ranked r JOIN orig o USING (transaction_id)),
parsed AS (
  SELECT *, (CASE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(nullif(trim(d), ''), '%Y-%m-%d')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND (try_cast(substr(nullif(trim(d), ''), 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(nullif(trim(d), ''), '%d-%m-%Y')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(nullif(trim(d), ''), '%m-%d-%Y')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND (try_cast(substr(nullif(trim(d), ''), 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(nullif(trim(d), ''), '%d/%m/%Y')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(nullif(trim(d), ''), '%m/%d/%Y')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(nullif(trim(d), ''), '%Y/%m/%d')::DATE
      WHEN regexp_full_match(nullif(trim(d), ''), '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(nullif(trim(d), ''), '%B %d, %Y')::DATE
    END) AS dd, (CASE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(nullif(trim(od), ''), '%Y-%m-%d')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND (try_cast(substr(nullif(trim(od), ''), 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(nullif(trim(od), ''), '%d-%m-%Y')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(nullif(trim(od), ''), '%m-%d-%Y')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND (try_cast(substr(nullif(trim(od), ''), 1, 2) AS INTEGER) > 12 OR false) THEN try_strptime(nullif(trim(od), ''), '%d/%m/%Y')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(nullif(trim(od), ''), '%m/%d/%Y')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(nullif(trim(od), ''), '%Y/%m/%d')::DATE
      WHEN regexp_full_match(nullif(trim(od), ''), '[A-Za-z]+ [0-9]{2}, [0-9]{4}') THEN try_strptime(nullif(trim(od), ''), '%B %d, %Y')::DATE
    END) AS odd
  FROM pairs WHERE rn > 1)
SELECT nullif(trim(os), '') AS store_id, kind, CAST(sum(n) AS BIGINT) AS line_count FROM (
  SELECT os, CASE WHEN s IS NOT DISTINCT FROM os AND p IS NOT DISTINCT FROM op AND q IS NOT DISTINCT FROM oq
                       AND d IS NOT DISTINCT FROM od AND pr IS NOT DISTINCT FROM opr THEN 'unchanged'
                  WHEN s IS NOT DISTINCT FROM os AND p IS NOT DISTINCT FROM op AND q IS NOT DISTINCT FROM oq
                       AND pr IS NOT DISTINCT FROM opr AND dd IS NOT DISTINCT FROM odd THEN 'date respelled'
                  ELSE 'corrected' END AS kind, 1 AS n
  FROM parsed
  UNION ALL
  SELECT os, 'appended twice', copies - 1 FROM pairs WHERE copies > 1) u
GROUP BY ALL
