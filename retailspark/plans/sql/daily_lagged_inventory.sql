WITH days AS (
  SELECT unnest(generate_series(min(date)::TIMESTAMP, TIMESTAMP '2024-07-01', INTERVAL 1 DAY))::DATE AS date FROM daily_sales),
months AS (
  SELECT date_trunc('month', snapshot_date)::DATE AS month,
    sum(stock_on_hand)::BIGINT AS total_stock_on_hand, sum(units_received)::BIGINT AS total_units_received,
    sum(units_sold)::BIGINT AS total_units_sold_inv, avg(stockout_days) AS avg_stockout_days,
    avg(stockout_flag) AS pct_products_stockout, avg(overstock_flag) AS pct_products_overstock,
    avg(fill_rate) AS avg_fill_rate, avg(sell_through_rate) AS avg_sell_through,
    count(DISTINCT product_id) AS n_products_in_stock
  FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1)
SELECT date, months.* EXCLUDE (month)
FROM days LEFT JOIN months ON month = date_trunc('month', date) - INTERVAL 1 MONTH
