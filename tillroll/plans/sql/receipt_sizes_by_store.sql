{common/cleaned_receipts},
sizes AS (
  SELECT store_id, receipt_id, count(*) AS items, sum(quantity) AS units, sum(quantity * price) AS value
  FROM receipts GROUP BY ALL
)
SELECT store_id, count(*) AS receipts, avg(items) AS avg_items, median(items)::DOUBLE AS median_items,
       max(items) AS max_items, avg(units) AS avg_units, sum(value)::DOUBLE / count(*) AS avg_value
FROM sizes GROUP BY store_id
