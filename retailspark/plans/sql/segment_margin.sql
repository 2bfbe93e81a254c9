-- mean gross margin per segment, highest marked
WITH s AS (
  SELECT segment, count(*)::BIGINT AS n_products, avg((price - cogs) / price) AS mean_margin
  FROM products WHERE price IS NOT NULL AND price <> 0 GROUP BY segment
)
SELECT segment, n_products, mean_margin,
       (row_number() OVER (ORDER BY mean_margin DESC, segment) = 1)::INT AS is_top
FROM s
