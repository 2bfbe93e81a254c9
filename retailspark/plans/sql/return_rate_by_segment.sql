-- return rate per product segment
WITH s AS (SELECT product_id, count(*) AS n_lines, sum(quantity) AS units_sold FROM order_items GROUP BY 1),
r AS (SELECT product_id, count(*) AS n_returns, sum(return_quantity) AS return_qty
      FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) GROUP BY 1),
g AS (
  SELECT p.segment, sum(coalesce(n_lines, 0))::BIGINT AS n_lines, sum(coalesce(units_sold, 0))::BIGINT AS units_sold,
         sum(coalesce(n_returns, 0))::BIGINT AS n_returns, sum(coalesce(return_qty, 0))::BIGINT AS return_qty
  FROM products p LEFT JOIN s USING (product_id) LEFT JOIN r USING (product_id) GROUP BY 1
)
SELECT *, CASE WHEN n_lines <> 0 THEN n_returns / n_lines END AS return_rate_rows,
       CASE WHEN units_sold <> 0 THEN return_qty / units_sold END AS return_rate_qty FROM g
