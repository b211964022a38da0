-- Ticks and hours each trigger type held per active zone and day, 2024-02-05 06:00 to 2024-02-12 06:00.
WITH ticks AS (
  SELECT t AS tick FROM range(TIMESTAMPTZ '2024-02-05 06:00:00+00', TIMESTAMPTZ '2024-02-12 06:00:01+00', INTERVAL 30 MINUTE) r(t)
), grid AS (SELECT z.id AS zone_id, ticks.tick FROM zones z, ticks WHERE z.is_active
), w AS (
  SELECT g.zone_id, g.tick, r.rainfall_mm FROM grid g JOIN weather_readings r
    ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick AND r.created_at <= g.tick
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
), v AS (
  SELECT g.zone_id, g.tick,
         CAST(round(100 - 100.0 * r.order_volume / coalesce(r.baseline_volume, 150), 1) AS DECIMAL(5,2)) AS d
  FROM grid g JOIN volume_readings r
    ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick AND r.created_at <= g.tick
   AND r.order_volume IS NOT NULL AND (r.baseline_volume IS NULL OR r.baseline_volume <> 0)
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
), trig AS (
  SELECT g.zone_id, g.tick,
         CASE WHEN w.rainfall_mm >= 60 AND v.d >= 40 THEN 'combined' WHEN w.rainfall_mm >= 60 THEN 'rainfall'
              WHEN v.d >= 40 THEN 'volume_drop' END AS trigger_type
  FROM grid g LEFT JOIN w USING (zone_id, tick) LEFT JOIN v USING (zone_id, tick)
)
SELECT zone_id, CAST(tick AS DATE) AS date, trigger_type, count(*) AS ticks, count(*) * 0.5 AS hours
FROM trig WHERE trigger_type IS NOT NULL GROUP BY 1, 2, 3
