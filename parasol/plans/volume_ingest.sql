-- Distinct valid order counts with drop from baseline (default 150) and anomaly flag.
SELECT DISTINCT id, zone_id, recorded_at, order_volume, coalesce(baseline_volume, 150) AS baseline_volume,
       CAST(round(100 - 100.0 * order_volume / coalesce(baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_percentage,
       (100 - 100.0 * order_volume / coalesce(baseline_volume, 150)) >= 40 AS is_anomaly, created_at
FROM volume_readings
WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
