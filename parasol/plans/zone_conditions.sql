-- Banner, rain status and risk band per zone from its latest reading at t.
WITH w AS (
  SELECT zone_id, rainfall_mm, flood_alert FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
)
SELECT z.id AS zone_id, w.rainfall_mm, w.flood_alert,
       CASE WHEN w.rainfall_mm >= 60 OR w.flood_alert THEN 'flood' WHEN w.rainfall_mm >= 30 THEN 'heavy' END AS banner,
       CASE WHEN w.rainfall_mm >= 60 THEN 'trigger_active' WHEN w.rainfall_mm >= 30 THEN 'high_rainfall' ELSE 'normal' END AS status,
       CASE WHEN z.flood_risk_score >= 8 THEN 'high' WHEN z.flood_risk_score >= 6 THEN 'medium' ELSE 'low' END AS risk_band
FROM zones z LEFT JOIN w ON w.zone_id = z.id
