-- monthly refunds up to 2022-12-31, latest 24 months with refunds
WITH m AS (
  SELECT NULL::VARCHAR AS category, date_trunc('month', return_date)::DATE AS month, sum(refund_amount) AS refund, count(*)::BIGINT AS n_returns
  FROM (SELECT DISTINCT ON (return_id) * FROM product_returns) WHERE return_date <= DATE '2022-12-31' GROUP BY 2
)
SELECT category, month, refund, n_returns FROM (
  SELECT *, row_number() OVER (ORDER BY month DESC) AS k FROM m WHERE refund > 0) WHERE k <= 24
