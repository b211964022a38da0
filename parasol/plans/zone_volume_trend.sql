-- Hourly mean orders and mean one-place drop per zone over (t - 24 h, t].
WITH v AS (
  SELECT DISTINCT id, zone_id, recorded_at, order_volume, coalesce(baseline_volume, 150) AS b
  FROM volume_readings
  WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
    AND recorded_at > TIMESTAMPTZ '2024-02-11 06:00:00+00' AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
    AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT zone_id, date_trunc('hour', recorded_at) AS hour, count(*) AS readings,
       avg(order_volume)::DOUBLE AS avg_volume,
       avg(CAST(round(100 - 100.0 * order_volume / b, 1) AS DECIMAL(5,2)))::DOUBLE AS avg_drop
FROM v GROUP BY 1, 2
