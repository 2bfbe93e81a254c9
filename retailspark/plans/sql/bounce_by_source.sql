-- mean bounce rate per traffic source, lowest marked
WITH s AS (
  SELECT traffic_source, count(*)::BIGINT AS n_days, avg(bounce_rate) AS mean_bounce_rate
  FROM web_traffic GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY mean_bounce_rate, traffic_source) = 1)::INT AS is_lowest FROM s
