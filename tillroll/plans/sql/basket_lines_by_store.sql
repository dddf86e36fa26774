{common/cleaned_tables},
copies AS (
  SELECT store_id, transaction_date, transaction_id, count(*) AS n, sum(quantity) AS q FROM valid GROUP BY ALL
),
days AS (
  SELECT store_id, transaction_date AS day, sum(n) AS lines, sum(q) AS units, min(n) AS fewest FROM copies GROUP BY ALL
)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*) AS sale_days,
       len(generate_series(min(day), max(day), INTERVAL 1 DAY)) - count(*) AS missing_days,
       count(*) FILTER (fewest >= 2) AS repeated_days,
       min(lines)::BIGINT AS min_lines, median(lines)::DOUBLE AS median_lines, max(lines)::BIGINT AS max_lines,
       min(units)::BIGINT AS min_units, median(units)::DOUBLE AS median_units, max(units)::BIGINT AS max_units
FROM days GROUP BY store_id
