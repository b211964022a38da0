-- Active zones with active riders, active policies, current rain and alert.
WITH w AS (
  SELECT zone_id, rainfall_mm, flood_alert FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
)
SELECT z.id AS zone_id, z.name, z.city, z.flood_risk_score, z.zone_multiplier,
       (SELECT count(*) FROM riders r WHERE r.zone_id = z.id AND r.is_active AND r.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') AS active_riders,
       (SELECT count(*) FROM policies p WHERE p.zone_id = z.id AND p.status = 'active' AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') AS active_policies,
       coalesce(w.rainfall_mm, 0) AS latest_rainfall, coalesce(w.flood_alert, false) AS flood_alert
FROM zones z LEFT JOIN w ON w.zone_id = z.id
WHERE z.is_active
