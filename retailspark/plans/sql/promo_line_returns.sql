WITH returned AS (SELECT DISTINCT order_id, product_id FROM product_returns),
l AS (
  SELECT i.promo_id, i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS revenue,
         r.order_id IS NOT NULL AS came_back
  FROM order_items i LEFT JOIN returned r ON i.order_id = r.order_id AND i.product_id = r.product_id),
p AS (
  SELECT promo_id, count(*) AS n_lines, count(*) FILTER (came_back) AS n_returned_lines, sum(revenue) AS revenue,
         coalesce(sum(revenue) FILTER (came_back), 0) AS returned_revenue
  FROM l GROUP BY promo_id)
SELECT p.promo_id, promo_type, discount_value, n_lines, n_returned_lines,
       100.0 * n_returned_lines / n_lines AS return_rate_pct, revenue, returned_revenue
FROM p LEFT JOIN promotions USING (promo_id)
