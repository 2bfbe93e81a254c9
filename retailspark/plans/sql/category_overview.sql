-- per category: products, revenue, net revenue, mean margin, mean return rate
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
), c AS (
  SELECT category, count(*)::BIGINT AS n_products, sum(revenue) AS revenue, sum(revenue - total_refund) AS net_revenue,
         avg(CASE WHEN price > 0 THEN (price - cogs) / price END) AS mean_margin,
         avg(CASE WHEN units_sold > 0 THEN return_qty / units_sold ELSE 0 END) AS mean_return_rate
  FROM pl GROUP BY 1
)
SELECT *, revenue / sum(revenue) OVER () AS revenue_share FROM c
