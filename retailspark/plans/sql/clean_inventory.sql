-- inventory without product descriptive columns
SELECT snapshot_date, product_id, stock_on_hand, units_received, units_sold, stockout_days,
       days_of_supply, fill_rate, stockout_flag, overstock_flag, reorder_flag, sell_through_rate, year, month
FROM inventory
