-- Every claim line with zone, policy number and cover, and payout status, number and time.
SELECT c.id AS claim_id, p.id AS payout_id, c.user_id, c.claim_number, c.created_at, c.status, c.claim_amount,
       z.name AS zone_name, po.policy_number, po.coverage_amount, p.status AS payout_status, p.payout_number,
       p.completed_at AS payout_completed_at
FROM claims c
JOIN zones z ON z.id = c.zone_id
JOIN (SELECT * FROM policies WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') po ON po.id = c.policy_id
LEFT JOIN (SELECT * FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') p ON p.claim_id = c.id
WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
