-- monthly inventory health per product category, latest snapshot per product and month
WITH inv AS (SELECT DISTINCT * FROM inventory),
m AS (SELECT *, date_trunc('month', snapshot_date)::DATE AS snapshot_month FROM inv),
s AS (SELECT * FROM m
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM m m2 WHERE m2.product_id = m.product_id AND m2.snapshot_month = m.snapshot_month))
SELECT p.category, s.snapshot_month, count(DISTINCT s.product_id)::BIGINT AS n_products,
       count(*) FILTER (WHERE stockout_flag = 1)::BIGINT AS n_stockout,
       (count(*) FILTER (WHERE stockout_flag = 1))::DOUBLE / count(*) AS stockout_share,
       sum(stockout_days)::BIGINT AS stockout_days, avg(days_of_supply) AS mean_days_of_supply,
       count(*) FILTER (WHERE reorder_flag = 1)::BIGINT AS n_reorder,
       count(*) FILTER (WHERE overstock_flag = 1)::BIGINT AS n_overstock,
       sum(units_received)::BIGINT AS units_received, sum(units_sold)::BIGINT AS units_sold,
       avg(fill_rate) AS mean_fill_rate, avg(sell_through_rate) AS mean_sell_through
FROM s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
