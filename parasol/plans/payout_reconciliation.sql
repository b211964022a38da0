-- Claims by t whose completed payouts by t disagree with the claim's status or amount, one row per issue.
WITH d AS (
  SELECT claim_id, count(*) AS n, sum(amount) AS paid FROM payouts
  WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY claim_id
), c AS (
  SELECT c.id AS claim_id, c.user_id, c.zone_id, c.status AS claim_status, c.claim_amount,
         coalesce(d.n, 0) AS completed_payouts, coalesce(d.paid, 0) AS paid_amount, d.paid AS raw_paid
  FROM claims c LEFT JOIN d ON d.claim_id = c.id WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT claim_id, user_id, zone_id, 'paid_without_payout' AS issue, claim_status, claim_amount, completed_payouts, paid_amount
FROM c WHERE claim_status = 'paid' AND completed_payouts = 0
UNION ALL SELECT claim_id, user_id, zone_id, 'payout_on_unpaid_claim', claim_status, claim_amount, completed_payouts, paid_amount
FROM c WHERE (claim_status IS NULL OR claim_status <> 'paid') AND completed_payouts > 0
UNION ALL SELECT claim_id, user_id, zone_id, 'paid_twice', claim_status, claim_amount, completed_payouts, paid_amount
FROM c WHERE completed_payouts > 1
UNION ALL SELECT claim_id, user_id, zone_id, 'amount_mismatch', claim_status, claim_amount, completed_payouts, paid_amount
FROM c WHERE completed_payouts > 0 AND raw_paid <> claim_amount
