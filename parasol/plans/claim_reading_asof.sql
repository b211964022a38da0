-- Every claim with the reading of its zone in force at the claim's creation time.
SELECT c.id AS claim_id, c.zone_id, c.created_at, w.id AS reading_id, w.recorded_at, w.rainfall_mm
FROM claims c
LEFT JOIN LATERAL (
  SELECT id, recorded_at, rainfall_mm FROM weather_readings r
  WHERE r.zone_id = c.zone_id AND r.recorded_at <= c.created_at AND r.created_at <= c.created_at
  ORDER BY r.recorded_at DESC, r.id DESC LIMIT 1
) w ON true
