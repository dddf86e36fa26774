{common/cleaned_receipts},
baskets AS (SELECT DISTINCT receipt_id, product_id FROM receipts),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT product_a, product_b, together, together / a.n AS confidence_ab, together / b.n AS confidence_ba,
       together * (SELECT count(DISTINCT receipt_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
