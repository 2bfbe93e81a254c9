-- margin-by-return-rate quadrant of sold products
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
  SELECT product_id, (price - cogs) / price AS margin, return_qty / units_sold AS return_rate_qty
  FROM pl WHERE units_sold > 0 AND price > 0
), th AS (SELECT quantile_cont(margin, 0.5) AS t FROM s)
SELECT product_id, margin, return_rate_qty, th.t AS margin_threshold,
       CASE WHEN margin >= th.t AND return_rate_qty < 0.05 THEN 'Star'
            WHEN margin >= th.t THEN 'Fix'
            WHEN return_rate_qty < 0.05 THEN 'Milk' ELSE 'Drop' END AS quadrant
FROM s, th
