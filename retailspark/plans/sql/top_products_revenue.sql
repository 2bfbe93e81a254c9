-- ten products with the most line revenue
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
)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS rank, product_id, category,
       units_sold::BIGINT AS units_sold, revenue, n_returns::BIGINT AS n_returns
FROM pl WHERE n_lines > 0 ORDER BY revenue DESC, product_id LIMIT 10
