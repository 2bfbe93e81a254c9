-- per order source: segment shares of its customers and a quality score
WITH eo AS (
  SELECT o.*, coalesce(r.rev, 0) AS order_revenue
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status IN ('delivered', 'returned', 'shipped', 'paid')) o
  LEFT JOIN (SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS rev FROM order_items GROUP BY 1) r USING (order_id)
),
snap AS (SELECT max(order_date) + 1 AS s FROM shop_orders),
c AS (
  SELECT customer_id, ((SELECT s FROM snap) - max(order_date))::INT AS recency, count(*)::BIGINT AS frequency,
         sum(order_revenue) AS monetary
  FROM eo WHERE customer_id IS NOT NULL GROUP BY 1
),
e AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM c),
r AS (SELECT c.*, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM c),
s AS (
  SELECT r.customer_id,
         6 - (1 + (recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS r_score,
         1 + (rk > 1 + (n - 1) * 0.2)::INT + (rk > 1 + (n - 1) * 0.4)::INT + (rk > 1 + (n - 1) * 0.6)::INT + (rk > 1 + (n - 1) * 0.8)::INT AS f_score,
         1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT AS m_score
  FROM r, e
),
seg AS (
  SELECT customer_id,
         CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
              WHEN r_score >= 4 THEN 'New / Promising'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              WHEN r_score <= 2 THEN 'Lost' ELSE 'Need Attention' END AS segment
  FROM s
),
modal AS (
  SELECT customer_id, order_source FROM (
    SELECT customer_id, order_source, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, order_source) AS k
    FROM eo WHERE customer_id IS NOT NULL GROUP BY 1, 2) WHERE k = 1
),
sh AS (
  SELECT m.order_source, count(*)::BIGINT AS n_customers,
         100.0 * avg((segment = 'Champions')::INT) AS pct_champions,
         100.0 * avg((segment = 'Loyal')::INT) AS pct_loyal,
         100.0 * avg((segment = 'At Risk')::INT) AS pct_at_risk
  FROM modal m JOIN seg USING (customer_id) GROUP BY 1
),
rev AS (SELECT order_source, sum(order_revenue) AS revenue, count(*) AS n FROM eo GROUP BY 1)
SELECT sh.order_source, n_customers, pct_champions, pct_loyal, pct_at_risk,
       2 * pct_champions + pct_loyal AS quality_score, rev.revenue, rev.revenue / rev.n AS aov
FROM sh LEFT JOIN rev USING (order_source)
