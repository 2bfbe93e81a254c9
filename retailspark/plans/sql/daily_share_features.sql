-- per day and dimension, share of orders by value
WITH o AS (
  SELECT o.order_date AS date, g.region, o.payment_method, o.device_type, o.order_source, o.order_status
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o LEFT JOIN geography g ON g.zip = o.zip
  WHERE o.order_date IS NOT NULL
), n AS (SELECT date, count(*) AS n FROM o GROUP BY 1),
l AS (
  SELECT date, 'region' AS dimension, region AS value FROM o UNION ALL
  SELECT date, 'payment_method', payment_method FROM o UNION ALL
  SELECT date, 'device_type', device_type FROM o UNION ALL
  SELECT date, 'order_source', order_source FROM o UNION ALL
  SELECT date, 'order_status', order_status FROM o
)
SELECT l.date, l.dimension, l.value, count(*) / any_value(n.n) AS share
FROM l JOIN n USING (date) WHERE l.value IS NOT NULL GROUP BY 1, 2, 3
