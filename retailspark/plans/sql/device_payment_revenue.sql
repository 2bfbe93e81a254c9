-- revenue of eligible orders by device and payment method
WITH eo AS (
  SELECT o.*, coalesce(r.rev, 0) AS order_revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')) o
  LEFT JOIN (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS rev FROM order_items GROUP BY 1) r USING (order_id)
)
SELECT device_type, payment_method, count(*)::BIGINT AS n_orders, sum(order_revenue) AS revenue
FROM eo WHERE device_type IS NOT NULL GROUP BY 1, 2
