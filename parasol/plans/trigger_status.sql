-- Trigger type and payout ratio of every zone from its latest rain and order drop at t.
WITH w AS (
  SELECT zone_id, rainfall_mm FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), v AS (
  SELECT zone_id,
         CAST(round(100 - 100.0 * order_volume / coalesce(baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_percentage
  FROM volume_readings
  WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
    AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), j AS (
  SELECT z.id AS zone_id, z.is_active, w.rainfall_mm, v.drop_percentage,
         coalesce(w.rainfall_mm >= 60, false) AS r, coalesce(v.drop_percentage >= 40, false) AS d
  FROM zones z LEFT JOIN w ON w.zone_id = z.id LEFT JOIN v ON v.zone_id = z.id
)
SELECT zone_id, is_active, rainfall_mm, drop_percentage,
       CASE WHEN r AND d THEN 'combined' WHEN r THEN 'rainfall' WHEN d THEN 'volume_drop' ELSE 'none' END AS trigger_type,
       CAST(CASE WHEN r AND d THEN 1.00 WHEN r THEN 0.75 WHEN d THEN 0.50 ELSE 0.00 END AS DECIMAL(3,2)) AS payout_ratio
FROM j
