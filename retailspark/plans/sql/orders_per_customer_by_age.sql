-- orders per customer for each age group
WITH o AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY 1),
s AS (
  SELECT c.age_group, count(*)::BIGINT AS n_customers, coalesce(sum(o.n), 0)::BIGINT AS n_orders
  FROM customers c LEFT JOIN o USING (customer_id)
  WHERE c.age_group IS NOT NULL GROUP BY 1
)
SELECT *, n_orders / n_customers AS orders_per_customer,
       (row_number() OVER (ORDER BY n_orders / n_customers DESC, age_group) = 1)::INT AS is_top
FROM s
