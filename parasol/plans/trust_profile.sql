-- Per-rider trust profile; each count or sum on its own table.
WITH r AS (SELECT * FROM riders WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'), s AS (
  SELECT r.*, CAST(coalesce(trust_score, 50) AS INTEGER) AS score FROM r
), rec AS (
  SELECT user_id, sum(amount) AS v FROM payouts WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY user_id
), pol AS (SELECT user_id, count(DISTINCT id) AS n FROM policies WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY user_id
), cl AS (
  SELECT user_id, count(DISTINCT id) FILTER (WHERE status = 'paid') AS paid,
         count(DISTINCT id) FILTER (WHERE status = 'fraud_hold') AS held
  FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY user_id
)
SELECT s.id AS user_id, s.score,
  CASE WHEN score >= 85 THEN 'Elite' WHEN score >= 65 THEN 'Trusted' WHEN score >= 45 THEN 'Good' WHEN score >= 25 THEN 'Building' ELSE 'New' END AS tier,
  CAST(CASE WHEN score >= 85 THEN 20 WHEN score >= 65 THEN 12 WHEN score >= 45 THEN 6 WHEN score >= 25 THEN 2 ELSE 0 END AS INTEGER) AS discount_pct,
  s.created_at AS member_since, CAST(coalesce(s.claim_free_weeks, 0) AS INTEGER) AS claim_free_weeks, z.name AS zone_name,
  coalesce(pol.n, 0) AS total_policies, coalesce(cl.paid, 0) AS paid_claims, coalesce(cl.held, 0) AS held_claims,
  coalesce(rec.v, 0) AS total_recovered, coalesce(s.total_income_lost, 0) AS total_lost,
  CAST(CASE WHEN coalesce(s.total_income_lost, 0) > 0 THEN round(100 * coalesce(rec.v, 0) / s.total_income_lost, 0) ELSE 0 END AS BIGINT) AS recovery_rate,
  coalesce(rec.v, 0) - 75 * coalesce(pol.n, 0) AS net_benefit
FROM s LEFT JOIN zones z ON z.id = s.zone_id LEFT JOIN rec ON rec.user_id = s.id
LEFT JOIN pol ON pol.user_id = s.id LEFT JOIN cl ON cl.user_id = s.id
