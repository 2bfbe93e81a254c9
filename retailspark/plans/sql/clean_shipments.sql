-- shipments with delivery lead time
SELECT *, (delivery_date - ship_date)::INT AS delivery_lead_time FROM shipments
