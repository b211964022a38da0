-- The 48 newest visible readings of each zone at t.
SELECT id AS reading_id, zone_id,
       CAST(row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) AS INTEGER) AS position,
       recorded_at, rainfall_mm, flood_alert
FROM weather_readings
WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
QUALIFY position <= 48
