-- The 30-minute sweep replayed from 2024-02-05 06:00 to 2024-02-12 06:00 with a recursive walk per policy and type.
WITH RECURSIVE ticks AS (
  SELECT t AS tick FROM range(TIMESTAMPTZ '2024-02-05 06:00:00+00', TIMESTAMPTZ '2024-02-12 06:00:01+00', INTERVAL 30 MINUTE) r(t)
), grid AS (SELECT z.id AS zone_id, ticks.tick FROM zones z, ticks WHERE z.is_active
), w AS (
  SELECT g.zone_id, g.tick, r.rainfall_mm FROM grid g JOIN weather_readings r
    ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick AND r.created_at <= g.tick
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
), v AS (
  SELECT g.zone_id, g.tick,
         CAST(round(100 - 100.0 * r.order_volume / coalesce(r.baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_percentage
  FROM grid g JOIN volume_readings r
    ON r.zone_id = g.zone_id AND r.recorded_at <= g.tick AND r.created_at <= g.tick
   AND r.order_volume IS NOT NULL AND (r.baseline_volume IS NULL OR r.baseline_volume <> 0)
  QUALIFY row_number() OVER (PARTITION BY g.zone_id, g.tick ORDER BY r.recorded_at DESC, r.id DESC) = 1
), trig AS (
  SELECT g.zone_id, g.tick,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 'combined'
              WHEN w.rainfall_mm >= 60 THEN 'rainfall' WHEN v.drop_percentage >= 40 THEN 'volume_drop' END AS trigger_type,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 1.00
              WHEN w.rainfall_mm >= 60 THEN 0.75 WHEN v.drop_percentage >= 40 THEN 0.50 END AS ratio
  FROM grid g LEFT JOIN w USING (zone_id, tick) LEFT JOIN v USING (zone_id, tick)
), fire AS (
  SELECT p.id AS policy_id, p.user_id, p.zone_id, t.trigger_type, t.tick,
         CAST(round(p.coverage_amount * t.ratio, 2) AS DECIMAL(10,2)) AS claim_amount,
         (SELECT max(s.created_at) FROM claims s WHERE s.policy_id = p.id AND s.trigger_type = t.trigger_type
            AND s.created_at <= t.tick) AS stored_last,
         row_number() OVER (PARTITION BY p.id, t.trigger_type ORDER BY t.tick) AS n
  FROM policies p JOIN trig t ON t.zone_id = p.zone_id AND t.trigger_type IS NOT NULL
  WHERE p.status = 'active' AND p.created_at <= t.tick AND p.end_date >= CAST(t.tick AS DATE)
), walk AS (
  SELECT f.*, (greatest(f.stored_last, NULL) IS NULL OR f.stored_last <= f.tick - INTERVAL 4 HOUR) AS emit,
         CASE WHEN f.stored_last IS NULL OR f.stored_last <= f.tick - INTERVAL 4 HOUR THEN f.tick END AS last_emit
  FROM fire f WHERE n = 1
  UNION ALL
  SELECT f.*,
         (greatest(coalesce(f.stored_last, w.last_emit), coalesce(w.last_emit, f.stored_last)) IS NULL
          OR greatest(coalesce(f.stored_last, w.last_emit), coalesce(w.last_emit, f.stored_last)) <= f.tick - INTERVAL 4 HOUR),
         CASE WHEN greatest(coalesce(f.stored_last, w.last_emit), coalesce(w.last_emit, f.stored_last)) IS NULL
                OR greatest(coalesce(f.stored_last, w.last_emit), coalesce(w.last_emit, f.stored_last)) <= f.tick - INTERVAL 4 HOUR
              THEN f.tick ELSE w.last_emit END
  FROM walk w JOIN fire f ON f.policy_id = w.policy_id AND f.trigger_type = w.trigger_type AND f.n = w.n + 1
), em AS (SELECT policy_id, user_id, zone_id, trigger_type, tick AS created_at, claim_amount FROM walk WHERE emit
), sc AS (
  SELECT e.*,
    (SELECT count(*) FROM claims h WHERE h.user_id = e.user_id AND h.trigger_type = e.trigger_type
       AND h.created_at > e.created_at - INTERVAL 6 HOUR AND h.created_at <= e.created_at)
    + (SELECT count(*) FROM em o WHERE o.user_id = e.user_id AND o.trigger_type = e.trigger_type
       AND o.created_at > e.created_at - INTERVAL 6 HOUR
       AND (o.created_at < e.created_at OR (o.created_at = e.created_at AND o.policy_id < e.policy_id))) AS dup_n,
    (SELECT count(*) FROM claims h WHERE h.user_id = e.user_id
       AND h.created_at > e.created_at - INTERVAL 7 DAY AND h.created_at <= e.created_at)
    + (SELECT count(*) FROM em o WHERE o.user_id = e.user_id AND o.created_at > e.created_at - INTERVAL 7 DAY
       AND (o.created_at < e.created_at OR (o.created_at = e.created_at AND o.policy_id < e.policy_id))) AS vel_n,
    CASE WHEN r.zone_id IS NOT NULL AND r.zone_id <> e.zone_id THEN 3 ELSE 0 END AS zm
  FROM em e LEFT JOIN riders r ON r.id = e.user_id
), f2 AS (
  SELECT *, CAST(least(10, greatest(least(4 * dup_n, 8),
            CASE WHEN vel_n > 5 THEN 7 WHEN vel_n > 3 THEN 5 WHEN vel_n > 1 THEN 2 ELSE 0 END, zm)) AS DECIMAL(4,2)) AS fraud_score
  FROM sc
)
SELECT policy_id, created_at, user_id, zone_id, trigger_type, claim_amount, fraud_score,
       CASE WHEN fraud_score > 7.5 THEN 'fraud_hold' WHEN fraud_score > 5 THEN 'pending' ELSE 'approved' END AS status
FROM f2
