-- Daily portfolio metrics for every UTC date from 2024-01-01 to 2024-03-31.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
u AS (SELECT CAST(created_at AS DATE) AS d FROM riders WHERE phone <> '9999999999'),
rain AS (
  SELECT CAST(recorded_at AS DATE) AS d, round(avg(rainfall_mm), 2) AS r,
         count(DISTINCT CASE WHEN flood_alert THEN zone_id END) AS za
  FROM weather_readings GROUP BY 1
), f AS (
  SELECT days.date,
    CAST((SELECT count(*) FROM u WHERE u.d <= days.date) AS INTEGER) AS total_riders,
    CAST((SELECT count(*) FROM u WHERE u.d = days.date) AS INTEGER) AS new_registrations,
    CAST((SELECT count(*) FROM policies p WHERE p.status = 'active' AND p.start_date <= days.date AND days.date <= p.end_date) AS INTEGER) AS active_policies,
    CAST(coalesce((SELECT sum(final_premium) FROM premium_charges c WHERE c.payment_status = 'paid' AND CAST(c.paid_at AS DATE) = days.date), 0) AS DECIMAL(12,2)) AS premiums_collected,
    CAST((SELECT count(*) FROM claims c WHERE CAST(c.created_at AS DATE) = days.date) AS INTEGER) AS claims_triggered,
    CAST((SELECT count(*) FROM claims c WHERE CAST(c.created_at AS DATE) = days.date AND c.status = 'paid') AS INTEGER) AS claims_paid,
    CAST((SELECT count(*) FROM claims c WHERE CAST(c.created_at AS DATE) = days.date AND c.status = 'fraud_hold') AS INTEGER) AS fraud_blocked,
    CAST(coalesce((SELECT sum(amount) FROM payouts p WHERE p.status = 'completed' AND CAST(p.completed_at AS DATE) = days.date), 0) AS DECIMAL(12,2)) AS payouts_total,
    CAST(coalesce(rain.r, 0) AS DECIMAL(6,2)) AS avg_rainfall_mm,
    CAST(coalesce(rain.za, 0) AS INTEGER) AS zones_affected
  FROM days LEFT JOIN rain ON rain.d = days.date
)
SELECT *, CAST(CASE WHEN premiums_collected = 0 THEN 0 ELSE round(payouts_total / premiums_collected, 4) END AS DECIMAL(6,4)) AS loss_ratio
FROM f
