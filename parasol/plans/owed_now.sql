-- Live policies in triggered active zones at t, with the amount the trigger pays.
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
), trig AS (
  SELECT z.id AS zone_id,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 'combined'
              WHEN w.rainfall_mm >= 60 THEN 'rainfall' WHEN v.drop_percentage >= 40 THEN 'volume_drop' END AS trigger_type,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 1.00
              WHEN w.rainfall_mm >= 60 THEN 0.75 WHEN v.drop_percentage >= 40 THEN 0.50 END AS ratio
  FROM zones z LEFT JOIN w ON w.zone_id = z.id LEFT JOIN v ON v.zone_id = z.id
  WHERE z.is_active
)
SELECT p.id AS policy_id, p.user_id, p.zone_id, trig.trigger_type, p.coverage_amount,
       CAST(round(p.coverage_amount * trig.ratio, 2) AS DECIMAL(10,2)) AS amount,
       r.full_name, r.phone, r.upi_id
FROM policies p
JOIN trig ON trig.zone_id = p.zone_id AND trig.trigger_type IS NOT NULL
LEFT JOIN riders r ON r.id = p.user_id
WHERE p.status = 'active' AND p.end_date >= DATE '2024-02-12' AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
