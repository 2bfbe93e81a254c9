-- cancellation rate per payment method
SELECT payment_method, count(*)::BIGINT AS n_orders,
       count(*) FILTER (WHERE order_status = 'cancelled')::BIGINT AS n_cancelled,
       100.0 * count(*) FILTER (WHERE order_status = 'cancelled') / count(*) AS cancel_rate
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) GROUP BY 1
