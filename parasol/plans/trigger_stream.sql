-- Every active zone on every 30-minute tick of the readings' span, from readings recorded by the tick.
WITH vol AS (
  SELECT * FROM volume_readings
  WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
    AND zone_id IS NOT NULL
), span AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(recorded_at) AS lo, max(recorded_at) AS hi FROM weather_readings WHERE zone_id IS NOT NULL
    UNION ALL SELECT min(recorded_at), max(recorded_at) FROM vol)
), ticks AS (
  SELECT make_timestamptz(CAST(ceil(epoch_us(lo) / 1800000000.0) * 1800000000 AS BIGINT)) AS a,
         make_timestamptz(CAST(floor(epoch_us(hi) / 1800000000.0) * 1800000000 AS BIGINT)) AS b FROM span
), grid AS (
  SELECT z.id AS zone_id, t AS tick FROM zones z, ticks, range(ticks.a, ticks.b + INTERVAL 1 MICROSECOND, INTERVAL 30 MINUTE) r(t)
  WHERE z.is_active
), w AS (
  SELECT g.zone_id, g.tick, r.rainfall_mm FROM grid g JOIN weather_readings r ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
), v AS (
  SELECT g.zone_id, g.tick, CAST(round(100 - 100.0 * r.order_volume / coalesce(r.baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_percentage
  FROM grid g JOIN vol r ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
)
SELECT g.zone_id, g.tick, w.rainfall_mm, v.drop_percentage,
       CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 'combined' WHEN w.rainfall_mm >= 60 THEN 'rainfall'
            WHEN v.drop_percentage >= 40 THEN 'volume_drop' ELSE 'none' END AS trigger_type,
       CAST(CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 1.00 WHEN w.rainfall_mm >= 60 THEN 0.75
                 WHEN v.drop_percentage >= 40 THEN 0.50 ELSE 0.00 END AS DECIMAL(3,2)) AS payout_ratio
FROM grid g LEFT JOIN w USING (zone_id, tick) LEFT JOIN v USING (zone_id, tick)
