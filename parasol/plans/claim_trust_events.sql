-- Trust change implied by each claim created by t.
WITH ev AS (
  SELECT id AS claim_id, user_id, created_at,
         CASE WHEN coalesce(fraud_score, 0) >= 7.5 THEN -25 WHEN coalesce(fraud_score, 0) >= 5 THEN -15
              WHEN coalesce(fraud_score, 0) >= 3 THEN -5 WHEN status IN ('approved', 'paid') THEN 2 END AS change,
         CASE WHEN coalesce(fraud_score, 0) >= 7.5 THEN 'claim_blocked_fraud' WHEN coalesce(fraud_score, 0) >= 5 THEN 'fraud_flag_detected'
              WHEN coalesce(fraud_score, 0) >= 3 THEN 'suspicious_activity' WHEN status IN ('approved', 'paid') THEN 'legitimate_claim_approved' END AS reason
  FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT claim_id, user_id, created_at, CAST(change AS INTEGER) AS change, reason FROM ev WHERE change IS NOT NULL
