-- Auto-renewing policies that ended yesterday, one per rider, with today's price for their own zone and cover.
WITH due AS (
  SELECT p.* FROM policies p JOIN riders r ON r.id = p.user_id
  WHERE p.auto_renew AND p.status = 'active' AND p.end_date = DATE '2024-02-11' AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC, p.id DESC) = 1
), pc AS (
  SELECT user_id, count(*) AS n FROM claims
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND status IS NOT NULL AND status <> 'fraud_hold' GROUP BY user_id
), f AS (
  SELECT d.user_id, d.id AS old_policy_id, z.id AS zone_id, d.coverage_amount,
         CAST(round(0.03 * d.coverage_amount + z.flood_risk_score * z.zone_multiplier
                    - CASE WHEN pc.n IS NULL THEN 0.003 * d.coverage_amount ELSE 0 END, 2) AS DECIMAL(8,2)) AS premium,
         CASE WHEN z.id IS NULL THEN 'unknown_zone'
              WHEN EXISTS (SELECT 1 FROM policies q WHERE q.user_id = d.user_id AND q.status = 'active' AND q.end_date >= DATE '2024-02-12'
                           AND q.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') THEN 'live_policy' END AS reason
  FROM due d LEFT JOIN zones z ON z.id = d.zone_id LEFT JOIN pc ON pc.user_id = d.user_id
)
SELECT user_id, old_policy_id, CASE WHEN reason IS NULL THEN 'renewed' ELSE 'refused' END AS decision, reason,
       CASE WHEN reason IS NULL THEN zone_id END AS zone_id, CASE WHEN reason IS NULL THEN coverage_amount END AS coverage_amount,
       CASE WHEN reason IS NULL THEN premium END AS weekly_premium,
       CASE WHEN reason IS NULL THEN DATE '2024-02-12' END AS start_date, CASE WHEN reason IS NULL THEN DATE '2024-02-19' END AS end_date
FROM f
