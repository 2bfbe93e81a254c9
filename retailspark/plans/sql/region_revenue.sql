-- line revenue per region up to 2022-12-31, all statuses
WITH o AS (SELECT DISTINCT order_id, zip FROM shop_orders WHERE order_date <= DATE '2022-12-31'),
r AS (
  SELECT g.region, sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0)) AS revenue
  FROM order_items i JOIN o USING (order_id) JOIN geography g ON g.zip = o.zip
  WHERE g.region IS NOT NULL GROUP BY 1
)
SELECT region, revenue, revenue / sum(revenue) OVER () AS share,
       (row_number() OVER (ORDER BY revenue DESC, region) = 1)::INT AS is_top,
       CASE WHEN min(revenue) OVER () > 0 AND max(revenue) OVER () / min(revenue) OVER () < 1.1
            THEN 1 ELSE 0 END AS about_equal
FROM r
