{common/cleaned_receipts},
baskets AS (SELECT DISTINCT receipt_id, product_id FROM receipts),
total AS (SELECT count(DISTINCT receipt_id) AS n FROM baskets),
frequent AS (
  WITH RECURSIVE grown AS (
    SELECT receipt_id, products, n FROM (
      SELECT receipt_id, [product_id] AS products, count(*) OVER (PARTITION BY product_id) AS n FROM baskets)
    WHERE n >= 5 AND 200 * n >= (SELECT n FROM total)
    UNION ALL
    SELECT receipt_id, products, n FROM (
      SELECT receipt_id, products, count(*) OVER (PARTITION BY products) AS n FROM (
        SELECT g.receipt_id, list_append(products, product_id) AS products
        FROM grown g JOIN baskets b ON g.receipt_id = b.receipt_id AND b.product_id > products[-1]))
    WHERE n >= 5 AND 200 * n >= (SELECT n FROM total)
  )
  SELECT DISTINCT products, n FROM grown
),
rules AS (
  SELECT suggestion, list_filter(products, lambda x: x <> suggestion) AS basket, together
  FROM (SELECT unnest(products) AS suggestion, products, n AS together FROM frequent WHERE len(products) > 2)
)
SELECT basket, suggestion, together, together / b.n AS confidence, together / b.n * (SELECT n FROM total) / s.n AS lift
FROM rules JOIN frequent b ON b.products = basket JOIN frequent s ON s.products = [suggestion]
