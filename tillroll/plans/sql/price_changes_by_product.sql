{common/cleaned_tables},
sold AS (
  SELECT product_id, transaction_date AS day, price, sum(quantity) AS q FROM sales GROUP BY ALL
),
prices AS (
  SELECT DISTINCT ON (product_id, day) product_id, day, price FROM sold ORDER BY product_id, day, q DESC, price
),
steps AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS before FROM prices
)
SELECT product_id, day AS change_date, before AS previous_price, price AS new_price, price - before AS price_change,
       CASE WHEN before <> 0 THEN (price - before)::DOUBLE / before::DOUBLE END AS change_ratio
FROM steps WHERE price <> before
