-- used promotions by type
WITH up AS (
  SELECT p.*, u.revenue, u.total_discount,
         CASE WHEN u.total_discount <> 0 THEN u.revenue / u.total_discount END AS roi
  FROM promotions p JOIN (
    SELECT promo_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue,
           coalesce(sum(discount_amount), 0) AS total_discount
    FROM order_items WHERE promo_id IS NOT NULL GROUP BY 1) u USING (promo_id)
)
SELECT promo_type, count(*)::BIGINT AS n_promos, sum(revenue) AS revenue, sum(total_discount) AS total_discount, avg(roi) AS avg_roi
FROM up GROUP BY 1
