{common/cleaned_tables},
sold AS (
  SELECT year(transaction_date) * 12 + month(transaction_date) - 1 AS ym, product_id,
         sum(quantity * (price * 100)::HUGEINT)::HUGEINT AS r, sum(quantity)::HUGEINT AS q
  FROM sales GROUP BY ALL
),
months AS (
  SELECT coalesce(n.ym, o.ym + 1) AS ym, coalesce(n.product_id, o.product_id) AS product_id,
         n.r AS r1, n.q AS q1, o.r AS r0, o.q AS q0, (2 * o.r * n.q + o.q) // (2 * o.q) AS base
  FROM sold n FULL JOIN sold o ON n.product_id = o.product_id AND n.ym = o.ym + 1
)
SELECT (ym // 12)::INTEGER AS year, (ym % 12 + 1)::INTEGER AS month, category,
       (coalesce(sum(r1), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS revenue,
       (coalesce(sum(r0), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS previous_revenue,
       (coalesce(sum(base - r0), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS volume_effect,
       (coalesce(sum(r1 - base), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS price_effect,
       (coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS new_effect,
       (coalesce(-sum(r0) FILTER (r1 IS NULL), 0)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS lost_effect
FROM months LEFT JOIN products USING (product_id)
WHERE ym > (SELECT min(ym) FROM sold) AND ym <= (SELECT max(ym) FROM sold)
GROUP BY ym, category
