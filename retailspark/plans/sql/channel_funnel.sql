-- per order source: eligible orders, customers, revenue, averages
WITH eo AS (
  SELECT o.*, coalesce(r.rev, 0) AS order_revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')) o
  LEFT JOIN (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS rev FROM order_items GROUP BY 1) r USING (order_id)
), s AS (
  SELECT order_source, count(*)::BIGINT AS n_orders, count(DISTINCT customer_id)::BIGINT AS n_unique_customers,
         sum(order_revenue) AS revenue FROM eo GROUP BY 1
)
SELECT *, revenue / n_orders AS aov,
       CASE WHEN n_unique_customers > 0 THEN revenue / n_unique_customers END AS revenue_per_customer FROM s
