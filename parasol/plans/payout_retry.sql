-- Approved or paid claims whose payouts have all failed, paid again in full.
SELECT c.id AS claim_id, 'PAY-2024-' || upper(md5(c.id::VARCHAR || '|retry|2024-02-12 06:00:00')) AS payout_number, c.user_id,
       c.claim_amount AS amount, r.upi_id, 'upi' AS payment_method, 'completed' AS status, TIMESTAMPTZ '2024-02-12 06:00:00+00' AS initiated_at, p.n AS failed_attempts
FROM claims c
JOIN (SELECT claim_id, count(*) AS n FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
      GROUP BY claim_id HAVING count(*) = count(*) FILTER (WHERE status = 'failed')) p ON p.claim_id = c.id
LEFT JOIN riders r ON r.id = c.user_id
WHERE c.status IN ('approved', 'paid') AND c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
