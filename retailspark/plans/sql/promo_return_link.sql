-- lines with and without a promotion: share whose order has a return
WITH ro AS (SELECT DISTINCT order_id FROM product_returns)
SELECT (promo_id IS NOT NULL)::INT AS with_promo, count(*)::BIGINT AS n_lines,
       count(ro.order_id)::BIGINT AS n_with_return, 100.0 * count(ro.order_id) / count(*) AS return_rate_pct,
       sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue
FROM order_items i LEFT JOIN ro USING (order_id) GROUP BY 1
