{common/cleaned_tables},
sold AS (
  SELECT product_id, sum(quantity * price)::DECIMAL(38,2) AS total_revenue FROM sales GROUP BY product_id
),
summed AS (
  SELECT *, coalesce(sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(38,2) AS revenue_before,
         sum(total_revenue) OVER () AS everything
  FROM sold
)
SELECT product_id, total_revenue, revenue_before,
       CASE WHEN revenue_before * 5 < everything * 4 THEN 'A'
            WHEN revenue_before * 20 < everything * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM summed
