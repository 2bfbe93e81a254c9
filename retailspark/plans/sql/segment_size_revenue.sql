-- revenue of segment by size
WITH l AS (
  SELECT p.segment, p.size, i.quantity * i.unit_price - coalesce(i.discount_amount, 0) AS r
  FROM order_items i JOIN products p USING (product_id)
)
SELECT segment,
       coalesce(sum(r) FILTER (WHERE size = 'S'), 0) AS S, coalesce(sum(r) FILTER (WHERE size = 'M'), 0) AS M,
       coalesce(sum(r) FILTER (WHERE size = 'L'), 0) AS L, coalesce(sum(r) FILTER (WHERE size = 'XL'), 0) AS XL,
       sum(r) AS total
FROM l GROUP BY 1
