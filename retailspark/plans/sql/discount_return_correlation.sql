-- correlation of daily discount and daily wrong_size returns
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
d AS (SELECT o.order_date AS date, sum(i.discount_amount) AS discount FROM order_items i JOIN o USING (order_id) GROUP BY 1),
r AS (SELECT return_date AS date, count(*) AS returns FROM (SELECT DISTINCT ON (return_id) * FROM product_returns)
      WHERE return_reason = 'wrong_size' GROUP BY 1),
days AS (SELECT unnest(generate_series((SELECT min(order_date) FROM o), (SELECT max(order_date) FROM o), INTERVAL 1 DAY))::DATE AS date),
s AS (SELECT coalesce(d.discount, 0) AS x, coalesce(r.returns, 0)::DOUBLE AS y FROM days LEFT JOIN d USING (date) LEFT JOIN r USING (date))
SELECT count(*)::BIGINT AS n_days, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson_r FROM s
