-- Every policy with zone name and its live claim count.
SELECT p.id AS policy_id, p.user_id, p.policy_number, p.status, z.name AS zone_name, p.coverage_amount,
       p.start_date, p.end_date, p.created_at,
       (SELECT count(*) FROM claims c WHERE c.policy_id = p.id AND c.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00') AS claims_count
FROM policies p LEFT JOIN zones z ON z.id = p.zone_id
WHERE p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
