-- Latest accepted reviewer decision per claim; unknown claims and statuses outside the four allowed are refused.
WITH d AS (SELECT DISTINCT * FROM claim_reviews WHERE reviewed_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
SELECT claim_id, status, rejected_reason, review_id, reviewed_at
FROM d
WHERE claim_id IN (SELECT id FROM claims) AND status IN ('approved', 'rejected', 'fraud_hold', 'pending')
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY reviewed_at DESC, review_id DESC) = 1
