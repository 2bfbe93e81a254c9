-- return reasons in the Urbanwear category
WITH r AS (
  SELECT DISTINCT ON (return_id) * FROM product_returns
), c AS (
  SELECT r.return_reason, count(*)::BIGINT AS n_returns
  FROM r JOIN products p USING (product_id)
  WHERE p.category = 'Urbanwear' AND r.return_reason IS NOT NULL
  GROUP BY 1
)
SELECT return_reason, n_returns, n_returns / sum(n_returns) OVER () AS share,
       (row_number() OVER (ORDER BY n_returns DESC, return_reason) = 1)::INT AS is_top
FROM c
