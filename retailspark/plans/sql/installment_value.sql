-- mean payment value per installment plan
WITH s AS (
  SELECT installments, count(*)::BIGINT AS n_payments, avg(payment_value) AS mean_payment_value
  FROM payments WHERE installments IN (1, 3, 6, 12) GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY mean_payment_value DESC, installments) = 1)::INT AS is_top FROM s
