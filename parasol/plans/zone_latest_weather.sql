-- Newest visible weather reading per known zone at t.
SELECT w.zone_id, w.id AS reading_id, w.recorded_at, w.rainfall_mm, w.rainfall_24h, w.flood_alert
FROM weather_readings w
WHERE w.recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  AND w.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  AND w.zone_id IN (SELECT id FROM zones)
QUALIFY row_number() OVER (PARTITION BY w.zone_id ORDER BY w.recorded_at DESC, w.id DESC) = 1
