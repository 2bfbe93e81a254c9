WITH orders AS (
  SELECT DISTINCT *, order_status IN ('delivered', 'returned', 'shipped', 'paid') AS eligible FROM shop_orders),
totals AS (
  SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue, count(promo_id) > 0 AS promo
  FROM order_items GROUP BY 1),
placed AS (
  SELECT customer_id, count(*) AS n_orders, count(*) FILTER (order_status = 'cancelled') AS n_cancelled,
    count(*) FILTER (eligible) AS n_eligible_orders, min(order_date) FILTER (eligible) AS first_order_date,
    max(order_date) FILTER (eligible) AS last_order_date, sum(revenue) FILTER (eligible) AS revenue,
    count(*) FILTER (eligible AND promo) AS n_promo_orders
  FROM orders LEFT JOIN totals USING (order_id) GROUP BY 1),
sources AS (
  SELECT customer_id, order_source AS main_source FROM orders WHERE eligible GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, order_source) = 1),
returned AS (
  SELECT customer_id, count(*) AS n_returns, sum(refund_amount) AS total_refund
  FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) JOIN orders USING (order_id) GROUP BY 1),
reviewed AS (
  SELECT customer_id, count(*) AS n_reviews, avg(rating) AS avg_rating
  FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY 1)
SELECT customer_id, gender, age_group, acquisition_channel, region, coalesce(n_orders, 0) AS n_orders,
  coalesce(n_cancelled, 0) AS n_cancelled, coalesce(n_eligible_orders, 0) AS n_eligible_orders,
  first_order_date, last_order_date, coalesce(revenue, 0) AS revenue,
  CASE WHEN n_eligible_orders > 0 THEN coalesce(revenue, 0) / n_eligible_orders END AS aov,
  coalesce(n_promo_orders, 0) AS n_promo_orders, main_source, coalesce(n_returns, 0) AS n_returns,
  coalesce(total_refund, 0) AS total_refund, coalesce(revenue, 0) - coalesce(total_refund, 0) AS net_revenue,
  coalesce(n_reviews, 0) AS n_reviews, avg_rating
FROM customers LEFT JOIN geography USING (zip) LEFT JOIN placed USING (customer_id) LEFT JOIN sources USING (customer_id)
LEFT JOIN returned USING (customer_id) LEFT JOIN reviewed USING (customer_id)
