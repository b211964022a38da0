-- Every rider with home zone name, flood risk, multiplier and role.
SELECT r.id AS user_id, r.full_name, r.phone, r.email, r.platform, r.is_active, r.zone_id,
       z.name AS zone_name, z.flood_risk_score, z.zone_multiplier,
       CASE WHEN r.phone = '9999999999' THEN 'admin' ELSE 'rider' END AS role
FROM riders r LEFT JOIN zones z ON z.id = r.zone_id
