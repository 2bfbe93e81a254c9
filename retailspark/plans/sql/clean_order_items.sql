-- order lines with line revenue and discount share
SELECT order_id, product_id, quantity, unit_price, discount_amount, promo_id,
       quantity * unit_price - coalesce(discount_amount, 0) AS line_revenue,
       CASE WHEN quantity * unit_price > 0 THEN coalesce(discount_amount, 0) / (quantity * unit_price) ELSE 0 END AS discount_pct
FROM order_items
