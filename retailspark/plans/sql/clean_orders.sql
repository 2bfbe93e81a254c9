-- orders with before-signup and revenue-eligibility flags
SELECT o.*,
       CASE WHEN o.order_date < c.signup_date THEN 1 ELSE 0 END::INT AS flag_order_before_signup,
       CASE WHEN o.order_status IN ('delivered', 'returned', 'shipped', 'paid') THEN 1 ELSE 0 END::INT AS is_revenue_eligible
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
