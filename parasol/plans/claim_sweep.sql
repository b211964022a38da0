-- The sweep at t: owed policies minus 4-hour repeats, rule-scored against stored claims and earlier policies of the sweep.
WITH w AS (
  SELECT zone_id, id, rainfall_mm FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), v AS (
  SELECT zone_id, CAST(round(100 - 100.0 * order_volume / coalesce(baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_percentage
  FROM volume_readings
  WHERE recorded_at IS NOT NULL AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
    AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
), trig AS (
  SELECT z.id AS zone_id, w.rainfall_mm, v.drop_percentage,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 'combined'
              WHEN w.rainfall_mm >= 60 THEN 'rainfall' WHEN v.drop_percentage >= 40 THEN 'volume_drop' END AS trigger_type,
         CASE WHEN w.rainfall_mm >= 60 AND v.drop_percentage >= 40 THEN 1.00
              WHEN w.rainfall_mm >= 60 THEN 0.75 WHEN v.drop_percentage >= 40 THEN 0.50 END AS ratio
  FROM zones z LEFT JOIN w ON w.zone_id = z.id LEFT JOIN v ON v.zone_id = z.id WHERE z.is_active
), cand AS (
  SELECT p.id AS policy_id, p.user_id, p.zone_id, trig.trigger_type,
         CAST(CASE WHEN trig.trigger_type = 'rainfall' THEN trig.rainfall_mm ELSE trig.drop_percentage END AS DECIMAL(8,2)) AS trigger_value,
         CAST(CASE WHEN trig.trigger_type = 'rainfall' THEN 60 ELSE 40 END AS DECIMAL(8,2)) AS trigger_threshold,
         CAST(round(p.coverage_amount * trig.ratio, 2) AS DECIMAL(10,2)) AS claim_amount
  FROM policies p JOIN trig ON trig.zone_id = p.zone_id AND trig.trigger_type IS NOT NULL
  WHERE p.status = 'active' AND p.end_date >= DATE '2024-02-12' AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM claims s WHERE s.policy_id = p.id AND s.trigger_type = trig.trigger_type
                    AND s.created_at > TIMESTAMPTZ '2024-02-12 06:00:00+00' - INTERVAL 4 HOUR AND s.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
), sc AS (
  SELECT c.*,
    (SELECT count(*) FROM claims h WHERE h.user_id = c.user_id AND h.trigger_type = c.trigger_type
       AND h.created_at > TIMESTAMPTZ '2024-02-12 06:00:00+00' - INTERVAL 6 HOUR AND h.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
    + (SELECT count(*) FROM cand o WHERE o.user_id = c.user_id AND o.trigger_type = c.trigger_type AND o.policy_id < c.policy_id) AS dup_n,
    (SELECT count(*) FROM claims h WHERE h.user_id = c.user_id AND h.created_at > TIMESTAMPTZ '2024-02-12 06:00:00+00' - INTERVAL 7 DAY AND h.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
    + (SELECT count(*) FROM cand o WHERE o.user_id = c.user_id AND o.policy_id < c.policy_id) AS vel_n,
    CASE WHEN r.zone_id IS NOT NULL AND r.zone_id <> c.zone_id THEN 3 ELSE 0 END AS zm
  FROM cand c LEFT JOIN (SELECT * FROM riders WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') r ON r.id = c.user_id
), f AS (
  SELECT *, CAST(least(10, greatest(least(4 * dup_n, 8),
            CASE WHEN vel_n > 5 THEN 7 WHEN vel_n > 3 THEN 5 WHEN vel_n > 1 THEN 2 ELSE 0 END, zm)) AS DECIMAL(4,2)) AS fraud_score
  FROM sc
)
SELECT 'CLM-2024-' || upper(md5(policy_id::VARCHAR || '|' || trigger_type || '|2024-02-12 06:00:00')) AS claim_number,
       policy_id, user_id, zone_id, trigger_type, trigger_value, trigger_threshold, claim_amount, fraud_score,
       CASE WHEN fraud_score > 7.5 THEN 'fraud_hold' WHEN fraud_score > 5 THEN 'pending' ELSE 'approved' END AS status
FROM f
