-- return rate per product size by rows and by quantity
WITH s AS (
  SELECT p.size, count(*)::BIGINT AS n_lines, sum(i.quantity)::BIGINT AS units_sold
  FROM order_items i JOIN products p USING (product_id) GROUP BY 1
), r AS (
  SELECT p.size, count(*)::BIGINT AS n_return_rows, sum(r.return_quantity)::BIGINT AS return_qty
  FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) r JOIN products p USING (product_id) GROUP BY 1
), j AS (
  SELECT coalesce(s.size, r.size) AS size, coalesce(n_lines, 0)::BIGINT AS n_lines,
         coalesce(units_sold, 0)::BIGINT AS units_sold, coalesce(n_return_rows, 0)::BIGINT AS n_return_rows,
         coalesce(return_qty, 0)::BIGINT AS return_qty
  FROM s FULL JOIN r ON s.size = r.size
)
SELECT *, CASE WHEN n_lines <> 0 THEN n_return_rows / n_lines END AS return_rate_rows,
       CASE WHEN units_sold <> 0 THEN return_qty / units_sold END AS return_rate_qty,
       (row_number() OVER (ORDER BY CASE WHEN n_lines <> 0 THEN n_return_rows / n_lines END DESC NULLS LAST, size) = 1)::INT AS is_top
FROM j
