-- Top ten active non-admin riders by trust score (NULL first), ranked within those ten.
WITH top AS (
  SELECT * FROM riders WHERE phone <> '9999999999' AND is_active
  ORDER BY trust_score DESC NULLS FIRST, id LIMIT 10
)
SELECT t.id AS user_id, t.full_name, t.platform, t.trust_score, z.name AS zone_name,
       CAST(rank() OVER (ORDER BY t.trust_score DESC NULLS FIRST) AS INTEGER) AS rank
FROM top t LEFT JOIN zones z ON z.id = t.zone_id
