-- Hourly covers live at t with whole minutes remaining.
SELECT id AS cover_id, user_id, zone_id, duration_hours, expires_at,
       CAST(floor(epoch_us(expires_at - TIMESTAMPTZ '2024-02-12 06:00:00+00') / 60000000.0) AS BIGINT) AS minutes_left
FROM hourly_covers
WHERE status = 'active' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND activated_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND expires_at > TIMESTAMPTZ '2024-02-12 06:00:00+00'
