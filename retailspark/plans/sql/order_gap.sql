-- median days between consecutive orders, customers with two or more orders
WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT customer_id,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
  FROM o
)
SELECT (SELECT count(*) FROM (SELECT customer_id FROM o GROUP BY 1 HAVING count(*) >= 2))::BIGINT AS n_customers,
       count(gap)::BIGINT AS n_gaps,
       quantile_cont(gap, 0.5)::DOUBLE AS median_gap_days
FROM g
