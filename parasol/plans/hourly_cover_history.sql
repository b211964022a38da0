-- Each rider's 20 newest hourly covers with zone name and status after expiry.
SELECT c.id AS cover_id, c.user_id,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.activated_at DESC, c.id DESC) AS INTEGER) AS position,
       z.name AS zone_name, c.duration_hours, c.activated_at, c.expires_at,
       CASE WHEN c.status = 'active' AND c.expires_at < TIMESTAMPTZ '2024-02-12 06:00:00+00' THEN 'expired' ELSE c.status END AS status
FROM hourly_covers c LEFT JOIN zones z ON z.id = c.zone_id
WHERE c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
QUALIFY position <= 20
