-- five used promotions with the lowest discount-adjusted return
WITH up AS (
  SELECT p.*, u.revenue, u.total_discount,
         CASE WHEN u.total_discount <> 0 THEN u.revenue / u.total_discount END AS roi
  FROM promotions p JOIN (
    SELECT promo_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue,
           coalesce(sum(discount_amount), 0) AS total_discount
    FROM order_items WHERE promo_id IS NOT NULL GROUP BY 1) u USING (promo_id)
), a AS (
  SELECT *, CASE WHEN total_discount <> 0 THEN (revenue - total_discount) / total_discount END AS adjusted_roi FROM up
)
SELECT row_number() OVER (ORDER BY adjusted_roi, promo_id)::INT AS rank, promo_id, promo_type, revenue, total_discount, adjusted_roi
FROM a WHERE adjusted_roi IS NOT NULL ORDER BY adjusted_roi, promo_id LIMIT 5
