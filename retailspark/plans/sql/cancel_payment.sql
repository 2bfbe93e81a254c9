-- payment methods of cancelled orders
WITH c AS (
  SELECT payment_method, count(DISTINCT order_id)::BIGINT AS n_cancelled
  FROM shop_orders WHERE order_status = 'cancelled' GROUP BY 1
)
SELECT payment_method, n_cancelled, n_cancelled / sum(n_cancelled) OVER () AS share,
       (row_number() OVER (ORDER BY n_cancelled DESC, payment_method) = 1)::INT AS is_top
FROM c
