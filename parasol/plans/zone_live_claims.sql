-- Claims of the last two minutes before the newest claim, with their riders.
SELECT c.id AS claim_id, c.zone_id, c.claim_number, c.policy_id, c.user_id, r.full_name, r.phone, c.trigger_type,
       c.claim_amount, c.fraud_score, c.status, c.created_at
FROM claims c JOIN riders r ON r.id = c.user_id
WHERE c.created_at > (SELECT max(created_at) FROM claims) - INTERVAL 2 MINUTE
