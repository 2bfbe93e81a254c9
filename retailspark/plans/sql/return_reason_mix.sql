-- return counts by category, size and reason with share inside category and size
WITH r AS (
  SELECT p.category, p.size, r.return_reason, count(*)::BIGINT AS n_returns
  FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) r JOIN products p USING (product_id)
  WHERE r.return_reason IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, n_returns / sum(n_returns) OVER (PARTITION BY category, size) AS share FROM r
