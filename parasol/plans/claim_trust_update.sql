-- Claim events folded one by one (recursive walk) into clamped trust scores.
WITH RECURSIVE ev AS (
  SELECT id AS claim_id, user_id, created_at,
         CASE WHEN coalesce(fraud_score, 0) >= 7.5 THEN -25 WHEN coalesce(fraud_score, 0) >= 5 THEN -15
              WHEN coalesce(fraud_score, 0) >= 3 THEN -5 WHEN status IN ('approved', 'paid') THEN 2 END AS change,
         CASE WHEN coalesce(fraud_score, 0) >= 7.5 THEN 'claim_blocked_fraud' WHEN coalesce(fraud_score, 0) >= 5 THEN 'fraud_flag_detected'
              WHEN coalesce(fraud_score, 0) >= 3 THEN 'suspicious_activity' WHEN status IN ('approved', 'paid') THEN 'legitimate_claim_approved' END AS reason
  FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
), e AS (
  SELECT ev.*, row_number() OVER (PARTITION BY ev.user_id ORDER BY ev.created_at, ev.claim_id) AS n
  FROM ev JOIN riders r ON r.id = ev.user_id WHERE change IS NOT NULL
), walk AS (
  SELECT r.id AS user_id, 0::BIGINT AS n, NULL::BIGINT AS claim_id, NULL::TIMESTAMPTZ AS created_at, NULL::INTEGER AS change,
         NULL::VARCHAR AS reason, NULL::INTEGER AS old_score, coalesce(r.trust_score, 50)::INTEGER AS score
  FROM riders r
  UNION ALL
  SELECT w.user_id, e.n, e.claim_id, e.created_at, e.change, e.reason, w.score,
         least(100, greatest(0, w.score + e.change))::INTEGER
  FROM walk w JOIN e ON e.user_id = w.user_id AND e.n = w.n + 1
)
SELECT user_id, CAST(arg_min(old_score, n) FILTER (WHERE n > 0) AS INTEGER) AS old_score,
       CAST(arg_max(score, n) AS INTEGER) AS new_score,
       lower(CASE WHEN arg_max(score, n) >= 85 THEN 'Elite' WHEN arg_max(score, n) >= 65 THEN 'Trusted'
                  WHEN arg_max(score, n) >= 45 THEN 'Good' WHEN arg_max(score, n) >= 25 THEN 'Building' ELSE 'New' END) AS trust_level,
       CAST(max(n) AS INTEGER) AS events
FROM walk GROUP BY user_id HAVING max(n) > 0
