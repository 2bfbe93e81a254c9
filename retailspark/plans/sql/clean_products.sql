-- products with gross margin, null when price is 0
SELECT *, CASE WHEN price <> 0 THEN (price - cogs) / price END AS gross_margin FROM products
