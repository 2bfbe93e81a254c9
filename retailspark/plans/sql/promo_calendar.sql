-- used promotions by start month and type, all twelve months
WITH up AS (
  SELECT p.*, u.revenue, u.total_discount,
         CASE WHEN u.total_discount <> 0 THEN u.revenue / u.total_discount END AS roi
  FROM promotions p JOIN (
    SELECT promo_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS revenue,
           coalesce(sum(discount_amount), 0) AS total_discount
    FROM order_items WHERE promo_id IS NOT NULL GROUP BY 1) u USING (promo_id)
), g AS (
  SELECT m AS start_month, t.promo_type FROM range(1, 13) r(m), (SELECT DISTINCT promo_type FROM up) t
), s AS (
  SELECT month(start_date)::INT AS start_month, promo_type, count(*) AS n_promos, avg(revenue) AS avg_revenue, avg(roi) AS avg_roi
  FROM up GROUP BY 1, 2
)
SELECT g.start_month::INT AS start_month, g.promo_type, coalesce(s.n_promos, 0)::BIGINT AS n_promos,
       coalesce(s.avg_revenue, 0) AS avg_revenue, s.avg_roi
FROM g LEFT JOIN s USING (start_month, promo_type)
