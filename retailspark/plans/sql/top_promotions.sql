-- ten used promotions with the highest revenue
WITH up AS (
  SELECT p.*, u.revenue, u.total_discount,
         CASE WHEN u.total_discount <> 0 THEN u.revenue / u.total_discount END AS roi
  FROM promotions p JOIN (
    SELECT promo_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue,
           coalesce(sum(discount_amount), 0) AS total_discount
    FROM order_items WHERE promo_id IS NOT NULL GROUP BY 1) u USING (promo_id)
)
SELECT row_number() OVER (ORDER BY revenue DESC, promo_id)::INT AS rank, promo_id, promo_name, promo_type,
       discount_value, revenue, total_discount, roi
FROM up ORDER BY revenue DESC, promo_id LIMIT 10
