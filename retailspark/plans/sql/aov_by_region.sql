-- average order value per region over eligible orders
WITH eo AS (
  SELECT o.*, coalesce(r.rev, 0) AS order_revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')) o
  LEFT JOIN (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS rev FROM order_items GROUP BY 1) r USING (order_id)
), s AS (
  SELECT g.region, count(*)::BIGINT AS n_orders, sum(order_revenue) AS revenue
  FROM eo JOIN geography g ON g.zip = eo.zip WHERE g.region IS NOT NULL GROUP BY 1
)
SELECT *, revenue / n_orders AS aov FROM s
