-- Six model features and rule flags per claim from the rider's 30-day history of claims on known policies.
WITH k AS (
  SELECT c.*, p.start_date FROM claims c JOIN policies p ON p.id = c.policy_id
), f AS (
  SELECT c.id AS claim_id, c.claim_amount::DOUBLE AS claim_amount, coalesce(w.rainfall_mm::DOUBLE, 0) AS rainfall_mm,
    (SELECT count(*) FROM k h WHERE h.user_id = c.user_id
       AND (h.created_at < c.created_at OR (h.created_at = c.created_at AND h.id < c.id))
       AND h.created_at > c.created_at - INTERVAL 30 DAY) AS n,
    (SELECT avg(h.claim_amount::DOUBLE) FROM k h WHERE h.user_id = c.user_id
       AND (h.created_at < c.created_at OR (h.created_at = c.created_at AND h.id < c.id))
       AND h.created_at > c.created_at - INTERVAL 30 DAY) AS a,
    (SELECT min(h.start_date) FROM k h WHERE h.user_id = c.user_id
       AND (h.created_at < c.created_at OR (h.created_at = c.created_at AND h.id < c.id))
       AND h.created_at > c.created_at - INTERVAL 30 DAY) AS s,
    c.created_at, c.trigger_type
  FROM claims c LEFT JOIN weather_readings w ON w.id = c.weather_data_id
), g AS (
  SELECT claim_id, claim_amount, rainfall_mm, CAST(n AS INTEGER) AS claims_last_30d, coalesce(a, 0) AS avg_claim_amount,
         coalesce(trunc(epoch_us(created_at - (CAST(s AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400000000.0), 0)::DOUBLE AS days_since_policy_start,
         CAST(CASE trigger_type WHEN 'combined' THEN 2 WHEN 'rainfall' THEN 1 ELSE 0 END AS INTEGER) AS trigger_type_encoded
  FROM f
), fl AS (
  SELECT *, list_filter([CASE WHEN claims_last_30d >= 4 THEN 'HIGH_CLAIM_VELOCITY' END,
                         CASE WHEN days_since_policy_start < 3 THEN 'NEW_POLICY_CLAIM' END,
                         CASE WHEN rainfall_mm < 40 AND trigger_type_encoded = 1 THEN 'LOW_RAINFALL_RAINFALL_CLAIM' END,
                         CASE WHEN claim_amount > 2 * avg_claim_amount THEN 'CLAIM_AMOUNT_SPIKE' END], lambda x: x IS NOT NULL) AS flags
  FROM g
)
SELECT *, CAST(least(len(flags), 2) AS INTEGER) AS uplift FROM fl
