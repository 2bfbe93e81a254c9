-- sold products in return-risk tiers
WITH pl AS (
  SELECT p.*, coalesce(s.units_sold, 0) AS units_sold, coalesce(s.revenue, 0) AS revenue,
         coalesce(r.return_qty, 0) AS return_qty, coalesce(r.total_refund, 0) AS total_refund,
         coalesce(s.n_lines, 0) AS n_lines, coalesce(r.n_returns, 0) AS n_returns
  FROM products p
  LEFT JOIN (SELECT product_id, count(*) AS n_lines, sum(quantity) AS units_sold,
                    sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue
             FROM order_items GROUP BY 1) s USING (product_id)
  LEFT JOIN (SELECT product_id, count(*) AS n_returns, sum(return_quantity) AS return_qty, sum(refund_amount) AS total_refund
             FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) GROUP BY 1) r USING (product_id)
), s AS (
  SELECT *, return_qty / units_sold AS rate,
         CASE WHEN return_qty / units_sold < 0.05 THEN 'Low Risk' WHEN return_qty / units_sold < 0.15 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_tier
  FROM pl WHERE units_sold > 0
), t(risk_tier, o) AS (VALUES ('Low Risk', 0), ('Medium Risk', 1), ('High Risk', 2))
SELECT t.risk_tier, count(s.product_id)::BIGINT AS n_products, quantile_cont(s.rate, 0.5) AS median_return_rate,
       coalesce(sum(s.revenue), 0) AS revenue, coalesce(sum(s.total_refund), 0) AS refund
FROM t LEFT JOIN s USING (risk_tier) GROUP BY t.risk_tier, t.o ORDER BY t.o
