-- review counts and ratings per product, order and category
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
p AS (
  SELECT product_id, count(*)::BIGINT AS n, avg(rating) AS a,
         count(*) FILTER (rating = 5) / count(*) AS hi, count(*) FILTER (rating <= 2) / count(*) AS lo
  FROM r GROUP BY 1
)
SELECT 'product' AS level, product_id, NULL::BIGINT AS order_id, NULL::VARCHAR AS category,
       n AS n_reviews, a AS avg_rating, hi AS pct_5_star, lo AS pct_1_2_star FROM p
UNION ALL
SELECT 'order', NULL, order_id, NULL, count(*)::BIGINT, avg(rating),
       count(*) FILTER (rating = 5) / count(*), count(*) FILTER (rating <= 2) / count(*) FROM r GROUP BY order_id
UNION ALL
SELECT 'category', NULL, NULL, category, sum(n)::BIGINT, avg(a), avg(hi), avg(lo)
FROM p JOIN products USING (product_id) GROUP BY category
