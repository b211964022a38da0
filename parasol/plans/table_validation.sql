-- Every violation of the declared constraints, one row per table, row, rule and column.
WITH v AS (
  SELECT 'zones' AS t, id, 'not_null' AS rule, 'name' AS col FROM zones WHERE name IS NULL
  UNION ALL SELECT 'zones', id, 'not_null', 'city' FROM zones WHERE city IS NULL
  UNION ALL SELECT 'zones', id, 'not_null', 'flood_risk_score' FROM zones WHERE flood_risk_score IS NULL
  UNION ALL SELECT 'zones', id, 'not_null', 'zone_multiplier' FROM zones WHERE zone_multiplier IS NULL
  UNION ALL SELECT 'riders', id, 'not_null', 'full_name' FROM riders WHERE full_name IS NULL
  UNION ALL SELECT 'riders', id, 'not_null', 'phone' FROM riders WHERE phone IS NULL
  UNION ALL SELECT 'riders', id, 'not_null', 'platform' FROM riders WHERE platform IS NULL
  UNION ALL SELECT 'policies', id, 'not_null', c FROM (UNPIVOT (SELECT id, user_id IS NULL AS user_id, zone_id IS NULL AS zone_id,
      policy_number IS NULL AS policy_number, status IS NULL AS status, coverage_amount IS NULL AS coverage_amount,
      weekly_premium IS NULL AS weekly_premium, start_date IS NULL AS start_date, end_date IS NULL AS end_date FROM policies)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'claims', id, 'not_null', c FROM (UNPIVOT (SELECT id, claim_number IS NULL AS claim_number, policy_id IS NULL AS policy_id,
      user_id IS NULL AS user_id, zone_id IS NULL AS zone_id, trigger_type IS NULL AS trigger_type, claim_amount IS NULL AS claim_amount FROM claims)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'payouts', id, 'not_null', c FROM (UNPIVOT (SELECT id, payout_number IS NULL AS payout_number, claim_id IS NULL AS claim_id,
      user_id IS NULL AS user_id, amount IS NULL AS amount FROM payouts)
      ON COLUMNS(* EXCLUDE (id)) INTO NAME c VALUE missing) WHERE missing
  UNION ALL SELECT 'zones', id, 'unique', 'name' FROM zones WHERE name IN (SELECT name FROM zones GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'riders', id, 'unique', 'phone' FROM riders WHERE phone IN (SELECT phone FROM riders GROUP BY phone HAVING count(*) > 1)
  UNION ALL SELECT 'riders', id, 'unique', 'email' FROM riders WHERE email IN (SELECT email FROM riders GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'policies', id, 'unique', 'policy_number' FROM policies WHERE policy_number IN (SELECT policy_number FROM policies GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'claims', id, 'unique', 'claim_number' FROM claims WHERE claim_number IN (SELECT claim_number FROM claims GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'payouts', id, 'unique', 'payout_number' FROM payouts WHERE payout_number IN (SELECT payout_number FROM payouts GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'riders', id, 'foreign_key', 'zone_id' FROM riders WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM zones)
  UNION ALL SELECT 'policies', id, 'foreign_key', 'zone_id' FROM policies WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM zones)
  UNION ALL SELECT 'claims', id, 'foreign_key', 'zone_id' FROM claims WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM zones)
  UNION ALL SELECT 'policies', id, 'foreign_key', 'user_id' FROM policies WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM riders)
  UNION ALL SELECT 'claims', id, 'foreign_key', 'user_id' FROM claims WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM riders)
  UNION ALL SELECT 'payouts', id, 'foreign_key', 'user_id' FROM payouts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM riders)
  UNION ALL SELECT 'claims', id, 'foreign_key', 'policy_id' FROM claims WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT id FROM policies)
  UNION ALL SELECT 'premium_charges', id, 'foreign_key', 'policy_id' FROM premium_charges WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT id FROM policies)
  UNION ALL SELECT 'payouts', id, 'foreign_key', 'claim_id' FROM payouts WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT id FROM claims)
  UNION ALL SELECT 'riders', id, 'length', 'full_name' FROM riders WHERE length(full_name) > 200
  UNION ALL SELECT 'riders', id, 'length', 'phone' FROM riders WHERE length(phone) > 15
  UNION ALL SELECT 'policies', id, 'status', 'status' FROM policies WHERE status NOT IN ('active', 'expired', 'cancelled', 'suspended')
  UNION ALL SELECT 'claims', id, 'status', 'status' FROM claims WHERE status NOT IN ('pending', 'approved', 'rejected', 'paid', 'fraud_hold')
  UNION ALL SELECT 'claims', id, 'status', 'trigger_type' FROM claims WHERE trigger_type NOT IN ('rainfall', 'volume_drop', 'combined')
  UNION ALL SELECT 'payouts', id, 'status', 'status' FROM payouts WHERE status NOT IN ('pending', 'processing', 'completed', 'failed')
  UNION ALL SELECT 'premium_charges', id, 'status', 'payment_status' FROM premium_charges WHERE payment_status NOT IN ('pending', 'paid', 'failed')
)
SELECT t AS table_name, CAST(id AS VARCHAR) AS row_id, rule, col AS column_name FROM v
