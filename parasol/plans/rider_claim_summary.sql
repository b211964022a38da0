-- Per rider: claim counts by status, claims filed and the amount received on paid claims.
WITH c AS (SELECT * FROM claims WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00')
SELECT r.id AS user_id,
       (SELECT count(*) FROM c WHERE c.user_id = r.id) AS total_claims,
       (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'paid') AS paid_count,
       (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'approved') AS approved_count,
       (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status = 'pending') AS pending_count,
       (SELECT count(*) FROM c WHERE c.user_id = r.id AND c.status IN ('paid', 'approved', 'pending')) AS claims_filed,
       coalesce((SELECT sum(claim_amount) FROM c WHERE c.user_id = r.id AND c.status = 'paid'), 0) AS total_received
FROM riders r
