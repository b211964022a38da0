-- Active riders, active policies and cover at risk per zone, with current rain.
WITH w AS (
  SELECT zone_id, rainfall_mm FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), p AS (SELECT * FROM policies WHERE status = 'active' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
SELECT z.id AS zone_id, z.name, z.flood_risk_score, z.zone_multiplier,
       (SELECT count(DISTINCT r.id) FROM riders r WHERE r.zone_id = z.id AND r.is_active AND r.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') AS riders_at_risk,
       (SELECT count(DISTINCT p.id) FROM p WHERE p.zone_id = z.id) AS active_policies,
       (SELECT sum(coverage_amount) FROM p WHERE p.zone_id = z.id) AS total_exposure,
       coalesce(w.rainfall_mm, 0) AS current_rainfall_mm
FROM zones z LEFT JOIN w ON w.zone_id = z.id
