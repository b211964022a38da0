-- The ten newest claim lines overall with rider, zone and payout number.
WITH lines AS (
  SELECT c.id AS claim_id, c.claim_number, c.created_at, r.full_name, r.phone, r.platform, z.name AS zone_name,
         p.id AS payout_id, p.payout_number
  FROM claims c
  JOIN (SELECT * FROM riders WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') r ON r.id = c.user_id
  JOIN zones z ON z.id = c.zone_id
  LEFT JOIN (SELECT * FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') p ON p.claim_id = c.id
  WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, claim_id DESC, payout_id DESC NULLS LAST) AS INTEGER) AS position,
       claim_id, claim_number, created_at, full_name, phone, platform, zone_name, payout_number
FROM lines QUALIFY position <= 10
