-- promotion lines applied outside the promotion's dates or category
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (
  SELECT i.promo_id, p.promo_type, i.discount_amount,
         CASE WHEN o.order_date < p.start_date OR o.order_date > p.end_date THEN 1 ELSE 0 END AS od,
         CASE WHEN p.applicable_category IS NOT NULL AND pr.category <> p.applicable_category THEN 1 ELSE 0 END AS wc
  FROM order_items i JOIN promotions p USING (promo_id) LEFT JOIN o USING (order_id)
       LEFT JOIN products pr ON pr.product_id = i.product_id
)
SELECT promo_id, promo_type, count(*)::BIGINT AS n_lines, sum(od)::BIGINT AS n_outside_dates,
       sum(wc)::BIGINT AS n_wrong_category, coalesce(sum(discount_amount) FILTER (WHERE od = 1), 0) AS discount_outside_dates,
       100.0 * sum(od) / count(*) AS pct_outside_dates
FROM l GROUP BY 1, 2
