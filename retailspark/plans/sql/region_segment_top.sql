-- ten region and segment pairs with the most line revenue
WITH o AS (SELECT DISTINCT order_id, zip FROM shop_orders),
s AS (
  SELECT g.region, p.segment, sum(i.quantity * i.unit_price - coalesce(i.discount_amount, 0)) AS revenue
  FROM order_items i JOIN o USING (order_id) JOIN geography g ON g.zip = o.zip JOIN products p ON p.product_id = i.product_id
  WHERE g.region IS NOT NULL AND p.segment IS NOT NULL GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY revenue DESC, region, segment)::INT AS rank, region, segment, revenue
FROM s ORDER BY revenue DESC, region, segment LIMIT 10
