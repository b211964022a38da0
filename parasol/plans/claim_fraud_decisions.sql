-- Rule-only fraud score, ordered flags, check type and action per claim.
WITH s AS (
  SELECT c.id AS claim_id,
    (SELECT count(*) FROM claims h WHERE h.user_id = c.user_id AND h.trigger_type = c.trigger_type
       AND (h.created_at < c.created_at OR (h.created_at = c.created_at AND h.id < c.id))
       AND h.created_at > c.created_at - INTERVAL 6 HOUR) AS dup_n,
    (SELECT count(*) FROM claims h WHERE h.user_id = c.user_id
       AND (h.created_at < c.created_at OR (h.created_at = c.created_at AND h.id < c.id))
       AND h.created_at > c.created_at - INTERVAL 7 DAY) AS vel_n,
    CASE WHEN r.zone_id IS NOT NULL AND r.zone_id <> c.zone_id THEN 3 ELSE 0 END AS zone_mismatch_score
  FROM claims c LEFT JOIN riders r ON r.id = c.user_id
), sc AS (
  SELECT claim_id, CAST(least(4 * dup_n, 8) AS INTEGER) AS duplicate_score,
         CAST(CASE WHEN vel_n > 5 THEN 7 WHEN vel_n > 3 THEN 5 WHEN vel_n > 1 THEN 2 ELSE 0 END AS INTEGER) AS velocity_score,
         CAST(zone_mismatch_score AS INTEGER) AS zone_mismatch_score
  FROM s
), d AS (
  SELECT claim_id, CAST(least(10, greatest(duplicate_score, velocity_score, zone_mismatch_score)) AS DECIMAL(4,2)) AS fraud_score,
         list_filter([CASE WHEN duplicate_score > 0 THEN 'duplicate_claim' END,
                      CASE WHEN velocity_score > 0 THEN 'high_velocity' END,
                      CASE WHEN zone_mismatch_score > 0 THEN 'zone_mismatch' END], lambda x: x IS NOT NULL) AS flag_types
  FROM sc
)
SELECT claim_id, fraud_score, flag_types, coalesce(flag_types[1], 'clean') AS check_type,
       CASE WHEN fraud_score > 7.5 THEN 'blocked' WHEN fraud_score > 5 THEN 'flagged' ELSE 'approved' END AS action,
       false AS ml_powered
FROM d
