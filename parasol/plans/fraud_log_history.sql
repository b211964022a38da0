-- Fraud checks numbered per rider, newest first.
SELECT id AS log_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS position,
       claim_id, check_type, risk_score, flags, action_taken AS action, created_at
FROM fraud_logs WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
