-- Newest valid volume reading per known zone at t, with its drop from baseline.
WITH v AS (
  SELECT DISTINCT id, zone_id, recorded_at, order_volume, coalesce(baseline_volume, 150) AS baseline_volume
  FROM volume_readings
  WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
    AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
    AND zone_id IN (SELECT id FROM zones)
)
SELECT zone_id, id AS reading_id, recorded_at, order_volume, baseline_volume,
       CAST(round(100 - 100.0 * order_volume / baseline_volume, 1) AS DECIMAL(5,2)) AS drop_percentage,
       (100 - 100.0 * order_volume / baseline_volume) >= 40 AS is_anomaly
FROM v
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
