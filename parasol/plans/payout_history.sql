-- Every payout with its claim number, trigger type and zone, and the rider's completed total.
WITH p AS (
  SELECT pay.id AS payout_id, pay.user_id, pay.payout_number, pay.amount, pay.status, pay.initiated_at,
         c.claim_number, c.trigger_type, z.name AS zone_name
  FROM payouts pay
  JOIN (SELECT * FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') c ON c.id = pay.claim_id
  JOIN zones z ON z.id = c.zone_id
  WHERE pay.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT p.*, coalesce(sum(CASE WHEN status = 'completed' THEN amount END) OVER (PARTITION BY user_id), 0) AS rider_completed_total
FROM p
