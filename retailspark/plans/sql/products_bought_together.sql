WITH orders AS (
  SELECT DISTINCT order_id FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')),
held AS (SELECT DISTINCT order_id, product_id FROM order_items JOIN orders USING (order_id)),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
  n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
