-- Claim events and Monday 06:00 weekly events over the claims' span, folded in (time, weekly first, claim id) order.
WITH RECURSIVE span AS (SELECT min(created_at) AS lo, max(created_at) AS hi FROM claims),
first_monday AS (
  SELECT CASE WHEN date_trunc('week', lo) + INTERVAL 6 HOUR >= lo THEN date_trunc('week', lo) + INTERVAL 6 HOUR
              ELSE date_trunc('week', lo) + INTERVAL 7 DAY + INTERVAL 6 HOUR END AS m, hi FROM span
), mondays AS (SELECT t FROM first_monday, range(m, hi + INTERVAL 1 MICROSECOND, INTERVAL 7 DAY) r(t)
), free AS (
  SELECT DISTINCT m.t AS et, p.user_id FROM mondays m
  JOIN policies p ON p.status = 'active' AND p.end_date >= CAST(m.t AS DATE) AND p.created_at <= m.t
  WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.user_id = p.user_id AND c.created_at > m.t - INTERVAL 7 DAY AND c.created_at <= m.t)
), renew AS (
  SELECT DISTINCT m.t AS et, p.user_id FROM mondays m JOIN policies p ON p.auto_renew AND p.start_date = CAST(m.t AS DATE)
), ev AS (
  SELECT user_id, et, 0 AS k, 0::BIGINT AS o, 5 AS change FROM free
  UNION ALL SELECT user_id, et, 0, 1, 10 FROM renew
  UNION ALL SELECT user_id, created_at, 1, id,
         CASE WHEN coalesce(fraud_score, 0) >= 7.5 THEN -25 WHEN coalesce(fraud_score, 0) >= 5 THEN -15
              WHEN coalesce(fraud_score, 0) >= 3 THEN -5 WHEN status IN ('approved', 'paid') THEN 2 END
  FROM claims
), e AS (
  SELECT ev.*, row_number() OVER (PARTITION BY ev.user_id ORDER BY ev.et, ev.k, ev.o) AS n
  FROM ev JOIN riders r ON r.id = ev.user_id WHERE change IS NOT NULL
), walk AS (
  SELECT r.id AS user_id, 0::BIGINT AS n, coalesce(r.trust_score, 50)::INTEGER AS score FROM riders r
  UNION ALL
  SELECT w.user_id, e.n, least(100, greatest(0, w.score + e.change))::INTEGER
  FROM walk w JOIN e ON e.user_id = w.user_id AND e.n = w.n + 1
)
SELECT user_id, CAST(arg_max(score, n) AS INTEGER) AS new_score,
       lower(CASE WHEN arg_max(score, n) >= 85 THEN 'Elite' WHEN arg_max(score, n) >= 65 THEN 'Trusted'
                  WHEN arg_max(score, n) >= 45 THEN 'Good' WHEN arg_max(score, n) >= 25 THEN 'Building' ELSE 'New' END) AS trust_level,
       CAST(max(n) AS INTEGER) AS events
FROM walk GROUP BY user_id HAVING max(n) > 0
