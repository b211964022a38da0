-- Monday run at t: +5 claim-free week with live cover, then +10 renewal starting today, clamped at each step.
WITH covered AS (
  SELECT DISTINCT user_id FROM policies
  WHERE status = 'active' AND end_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
), free AS (
  SELECT user_id FROM covered WHERE user_id NOT IN (
    SELECT user_id FROM claims WHERE created_at > TIMESTAMPTZ '2024-02-12 06:00:00+00' - INTERVAL 7 DAY AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND user_id IS NOT NULL)
), renew AS (
  SELECT DISTINCT user_id FROM policies WHERE auto_renew AND start_date = DATE '2024-02-12'
), s AS (
  SELECT r.id AS user_id, coalesce(r.trust_score, 50) AS s0, r.claim_free_weeks,
         r.id IN (SELECT user_id FROM free) AS f, r.id IN (SELECT user_id FROM renew) AS n
  FROM riders r
), s1 AS (
  SELECT *, CASE WHEN f THEN least(100, greatest(0, s0 + 5)) ELSE s0 END AS s1 FROM s WHERE f OR n
), s2 AS (
  SELECT *, CASE WHEN n THEN least(100, greatest(0, s1 + 10)) ELSE s1 END AS s2 FROM s1
)
SELECT user_id, CAST(s0 AS INTEGER) AS old_score, CAST(s2 AS INTEGER) AS new_score,
       lower(CASE WHEN s2 >= 85 THEN 'Elite' WHEN s2 >= 65 THEN 'Trusted' WHEN s2 >= 45 THEN 'Good' WHEN s2 >= 25 THEN 'Building' ELSE 'New' END) AS trust_level,
       CAST(coalesce(claim_free_weeks, 0) + CASE WHEN f THEN 1 ELSE 0 END AS INTEGER) AS claim_free_weeks,
       CAST(CASE WHEN f THEN 1 ELSE 0 END + CASE WHEN n THEN 1 ELSE 0 END AS INTEGER) AS events
FROM s2
