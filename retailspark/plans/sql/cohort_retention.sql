WITH o AS (
  SELECT DISTINCT order_id, customer_id, date_trunc('month', order_date)::date AS month FROM shop_orders
  WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid') AND order_date IS NOT NULL),
r AS (
  SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue
  FROM order_items GROUP BY order_id),
f AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
cells AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, o.month)::int AS months_since,
         count(DISTINCT coalesce(o.customer_id, -1)) AS n_active, sum(coalesce(r.revenue, 0)) AS revenue
  FROM o JOIN f ON o.customer_id IS NOT DISTINCT FROM f.customer_id LEFT JOIN r ON o.order_id = r.order_id
  GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, n_active, n_active / cohort_size AS retention, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS value_per_customer
FROM cells JOIN sizes USING (cohort_month)
