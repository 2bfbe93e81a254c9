-- eligible orders and revenue by age group, gender and region
WITH eo AS (
  SELECT o.*, coalesce(r.rev, 0) AS order_revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')) o
  LEFT JOIN (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS rev FROM order_items GROUP BY 1) r USING (order_id)
), s AS (
  SELECT c.age_group, c.gender, g.region, count(*)::BIGINT AS n_orders, sum(eo.order_revenue) AS revenue
  FROM eo JOIN customers c ON c.customer_id = eo.customer_id JOIN geography g ON g.zip = eo.zip
  WHERE c.age_group IS NOT NULL AND c.gender IS NOT NULL AND g.region IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, revenue / n_orders AS aov FROM s
