-- One dashboard row per rider: profile, current policy, claim counts, five newest claim lines, weather, premiums.
WITH r AS (SELECT * FROM riders WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'),
c AS (SELECT * FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'),
pay AS (SELECT * FROM payouts WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'),
cur AS (
  SELECT *, CAST(trunc(epoch_us(CAST(end_date AS TIMESTAMP) AT TIME ZONE 'UTC' - TIMESTAMPTZ '2024-02-12 06:00:00+00') / 86400000000.0) AS INTEGER) AS days_left
  FROM policies WHERE status = 'active' AND end_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), lines AS (
  SELECT c.user_id, c.claim_number, c.status, c.claim_amount, p.status AS payout_status,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.created_at DESC, c.id DESC, p.id DESC NULLS LAST) AS position
  FROM c JOIN zones z ON z.id = c.zone_id LEFT JOIN pay p ON p.claim_id = c.id
), w AS (
  SELECT zone_id, recorded_at, rainfall_mm, flood_alert FROM weather_readings
  WHERE recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY recorded_at DESC, id DESC) = 1
)
SELECT r.id AS user_id, z.name AS zone_name, CASE WHEN r.phone = '9999999999' THEN 'admin' ELSE 'rider' END AS role,
  CASE WHEN cur.id IS NULL THEN NULL ELSE {'policy_id': cur.id, 'policy_number': cur.policy_number, 'end_date': cur.end_date,
       'days_left': cur.days_left, 'urgency': CASE WHEN cur.days_left <= 1 THEN 'red' WHEN cur.days_left <= 3 THEN 'yellow' ELSE 'green' END} END AS policy,
  (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'paid') AS paid_count,
  (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'approved') AS approved_count,
  (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'pending') AS pending_count,
  coalesce((SELECT sum(claim_amount) FROM c WHERE c.user_id = r.id AND c.status = 'paid'), 0) AS total_received,
  coalesce((SELECT list({'claim_number': l.claim_number, 'status': l.status, 'claim_amount': l.claim_amount, 'payout_status': l.payout_status}
                        ORDER BY l.position) FROM lines l WHERE l.user_id = r.id AND l.position <= 5), []) AS recent_claims,
  CASE WHEN w.zone_id IS NULL THEN NULL ELSE {'recorded_at': w.recorded_at, 'rainfall_mm': w.rainfall_mm, 'flood_alert': w.flood_alert} END AS weather,
  coalesce((SELECT sum(final_premium) FROM premium_charges ch WHERE ch.user_id = r.id AND ch.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'), 0) AS total_premiums
FROM r LEFT JOIN zones z ON z.id = r.zone_id LEFT JOIN cur ON cur.user_id = r.id LEFT JOIN w ON w.zone_id = r.zone_id
