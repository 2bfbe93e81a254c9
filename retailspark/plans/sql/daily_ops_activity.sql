-- activity columns of the daily operations mart (calendar columns excluded)
WITH days AS (
  SELECT unnest(generate_series((SELECT min(date) FROM daily_sales), DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS date
), o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
rev AS (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS r FROM order_items GROUP BY 1),
od AS (
  SELECT o.order_date AS date, count(*) AS n_orders, count(DISTINCT o.customer_id) AS n_unique_customers,
         count(*) FILTER (WHERE order_status = 'cancelled') AS n_cancelled,
         count(*) FILTER (WHERE order_status = 'delivered') AS n_delivered,
         coalesce(sum(rev.r), 0) AS revenue_from_orders
  FROM o LEFT JOIN rev USING (order_id) GROUP BY 1
), inv AS (
  SELECT date_trunc('month', snapshot_date)::DATE AS m, sum(stock_on_hand) AS total_stock_on_hand,
         sum(units_received) AS total_units_received, sum(units_sold) AS total_units_sold_inv,
         avg(stockout_days) AS avg_stockout_days, avg(stockout_flag) AS pct_products_stockout,
         avg(overstock_flag) AS pct_products_overstock, avg(fill_rate) AS avg_fill_rate,
         avg(sell_through_rate) AS avg_sell_through, count(DISTINCT product_id) AS n_products_in_stock
  FROM (SELECT DISTINCT ON (product_id, snapshot_date) * FROM inventory) GROUP BY 1
), rd AS (
  SELECT return_date AS date, count(*) AS n_returns, sum(refund_amount) AS total_refund_daily
  FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) GROUP BY 1
)
SELECT d.date, s.revenue, s.cogs, w.sessions, w.unique_visitors, w.page_views, w.bounce_rate,
       w.avg_session_duration_sec, w.traffic_source,
       coalesce(od.n_orders, 0)::BIGINT AS n_orders, coalesce(od.n_unique_customers, 0)::BIGINT AS n_unique_customers,
       coalesce(od.n_cancelled, 0)::BIGINT AS n_cancelled, coalesce(od.n_delivered, 0)::BIGINT AS n_delivered,
       coalesce(od.revenue_from_orders, 0) AS revenue_from_orders,
       inv.total_stock_on_hand::BIGINT AS total_stock_on_hand, inv.total_units_received::BIGINT AS total_units_received,
       inv.total_units_sold_inv::BIGINT AS total_units_sold_inv, inv.avg_stockout_days, inv.pct_products_stockout,
       inv.pct_products_overstock, inv.avg_fill_rate, inv.avg_sell_through,
       inv.n_products_in_stock::BIGINT AS n_products_in_stock,
       coalesce(rd.n_returns, 0)::BIGINT AS n_returns, coalesce(rd.total_refund_daily, 0) AS total_refund_daily,
       CASE WHEN d.date <= DATE '2022-12-31' THEN 1 ELSE 0 END::INT AS is_train_period
FROM days d LEFT JOIN daily_sales s USING (date) LEFT JOIN web_traffic w USING (date)
     LEFT JOIN od USING (date) LEFT JOIN inv ON inv.m = date_trunc('month', d.date)::DATE
     LEFT JOIN rd USING (date)
