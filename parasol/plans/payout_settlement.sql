-- A completed UPI payout for each approved claim by t that has no payout by t.
SELECT c.id AS claim_id, 'PAY-2024-' || upper(md5(c.id::VARCHAR)) AS payout_number, c.user_id, c.claim_amount AS amount,
       r.upi_id, 'upi' AS payment_method, 'completed' AS status, TIMESTAMPTZ '2024-02-12 06:00:00+00' AS initiated_at
FROM claims c LEFT JOIN riders r ON r.id = c.user_id
WHERE c.status = 'approved' AND c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM payouts p WHERE p.claim_id = c.id AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
