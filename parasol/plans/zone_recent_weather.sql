-- Each zone with its 24 newest visible readings nested, newest first (NULL when none).
WITH top AS (
  SELECT zone_id, id, recorded_at, rainfall_mm, flood_alert FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) <= 24
), nested AS (
  SELECT zone_id,
         list({'reading_id': id, 'recorded_at': recorded_at, 'rainfall_mm': rainfall_mm, 'flood_alert': flood_alert}
              ORDER BY recorded_at DESC, id DESC) AS readings
  FROM top GROUP BY zone_id
)
SELECT z.id AS zone_id, z.name, z.flood_risk_score, z.zone_multiplier, n.readings
FROM zones z LEFT JOIN nested n ON n.zone_id = z.id
