-- First 60 mm reading in each cover's zone inside its window; covers without one are not returned.
SELECT c.id AS cover_id, c.user_id, c.zone_id, arg_min(w.id, (w.recorded_at, w.id)) AS reading_id,
       min(w.recorded_at) AS triggered_at, c.coverage_amount AS payout_amount
FROM hourly_covers c
JOIN weather_readings w ON w.zone_id = c.zone_id AND w.rainfall_mm >= 60
  AND w.recorded_at >= c.activated_at AND w.recorded_at < c.expires_at
  AND w.recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND w.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND c.status <> 'cancelled'
GROUP BY c.id, c.user_id, c.zone_id, c.coverage_amount
