-- promotions with duration in days
SELECT *, (end_date - start_date)::INT AS promo_duration_days FROM promotions
