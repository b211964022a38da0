-- Each rider's five newest claim lines (claim x payout), with zone name and payout.
WITH lines AS (
  SELECT c.user_id, c.id AS claim_id, c.claim_number, c.created_at, c.status, c.claim_amount, z.name AS zone_name,
         p.id AS payout_id, p.payout_number, p.status AS payout_status
  FROM claims c JOIN zones z ON z.id = c.zone_id
  LEFT JOIN (SELECT * FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') p ON p.claim_id = c.id
  WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, claim_id DESC, payout_id DESC NULLS LAST) AS INTEGER) AS position,
       claim_id, claim_number, created_at, status, claim_amount, zone_name, payout_number, payout_status
FROM lines QUALIFY position <= 5
