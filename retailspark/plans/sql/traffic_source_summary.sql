-- sessions and bounce rate per traffic source up to 2022-12-31
SELECT traffic_source, count(*)::BIGINT AS n_days, sum(sessions)::BIGINT AS total_sessions, avg(bounce_rate) AS avg_bounce
FROM web_traffic WHERE date <= DATE '2022-12-31' GROUP BY 1
