-- delivery lead time per region
WITH o AS (SELECT DISTINCT order_id, zip FROM shop_orders),
s AS (SELECT g.region, s.delivery_date - s.ship_date AS lead
      FROM shipments s JOIN o USING (order_id) JOIN geography g ON g.zip = o.zip WHERE g.region IS NOT NULL)
SELECT region, count(*)::BIGINT AS n_shipments, count(lead)::BIGINT AS n_delivered, avg(lead) AS mean_lead_days,
       quantile_cont(lead, 0.5)::DOUBLE AS median_lead_days, count(*) FILTER (WHERE lead < 0)::BIGINT AS n_delivered_before_ship
FROM s GROUP BY 1
