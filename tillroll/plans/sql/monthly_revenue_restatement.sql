{common/cleaned_tables},
ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                date_trunc('month', max(loaded_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH))::DATE AS as_of
  FROM valid
),
known AS (
  SELECT DISTINCT ON (as_of, transaction_id) as_of, transaction_date, quantity * price AS revenue
  FROM ends JOIN valid ON (loaded_at AT TIME ZONE 'UTC') < as_of
  ORDER BY as_of, transaction_id, loaded_at DESC, source_file DESC, line_no DESC
),
months AS (
  SELECT as_of, year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
         count(*) AS sale_count, sum(revenue)::DECIMAL(38,2) AS total_revenue
  FROM known GROUP BY ALL
)
SELECT m.*, p.total_revenue AS previous_revenue
FROM months m LEFT JOIN months p
  ON p.year = m.year AND p.month = m.month AND p.as_of = (m.as_of - INTERVAL 1 MONTH)::DATE
