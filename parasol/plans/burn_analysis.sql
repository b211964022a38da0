-- Each full week of weather replayed on the policy book of t: claims 4 hours apart per trigger type, each week on its own.
WITH RECURSIVE wr AS (SELECT * FROM weather_readings WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
), vr AS (
  SELECT *, CAST(round(100 - 100.0 * order_volume / coalesce(baseline_volume, 150), 1) AS DECIMAL(5,2)) AS drop_pct FROM volume_readings
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND recorded_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND order_volume IS NOT NULL AND (baseline_volume IS NULL OR baseline_volume <> 0)
), span AS (SELECT min(recorded_at) AS a, max(recorded_at) AS z FROM wr
), weeks AS (
  SELECT w AS week FROM span, range(date_trunc('week', a), date_trunc('week', z), INTERVAL 7 DAY) r(w) WHERE w >= a
), book AS (
  SELECT p.* FROM policies p JOIN zones z ON z.id = p.zone_id AND z.is_active
  WHERE p.status = 'active' AND p.end_date >= DATE '2024-02-12' AND p.created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
), ticks AS (
  SELECT z.zone_id, week, week + to_minutes(30 * n) AS tick FROM (SELECT DISTINCT zone_id FROM book) z, weeks, range(336) r(n)
), fire AS (
  SELECT k.zone_id, k.week, k.tick, CASE WHEN w.rainfall_mm >= 60 AND v.drop_pct >= 40 THEN 'combined'
         WHEN w.rainfall_mm >= 60 THEN 'rainfall' WHEN v.drop_pct >= 40 THEN 'volume_drop' END AS kind
  FROM ticks k
  ASOF LEFT JOIN (SELECT zone_id, recorded_at, arg_max(rainfall_mm, id) AS rainfall_mm FROM wr GROUP BY ALL) w
    ON w.zone_id = k.zone_id AND w.recorded_at <= k.tick
  ASOF LEFT JOIN (SELECT zone_id, recorded_at, arg_max(drop_pct, id) AS drop_pct FROM vr GROUP BY ALL) v
    ON v.zone_id = k.zone_id AND v.recorded_at <= k.tick
), made AS (
  SELECT zone_id, week, kind, min(tick) AS tick FROM fire WHERE kind IS NOT NULL GROUP BY zone_id, week, kind
  UNION ALL
  SELECT m.zone_id, m.week, m.kind, (SELECT min(f.tick) FROM fire f WHERE f.zone_id = m.zone_id AND f.week = m.week AND f.kind = m.kind
                                     AND f.tick >= m.tick + INTERVAL 4 HOUR) FROM made m WHERE m.tick IS NOT NULL
), n AS (SELECT zone_id, week, kind, count(tick) AS n FROM made GROUP BY ALL
), loss AS (
  SELECT b.zone_id, n.week, sum(n.n) AS claims,
         sum(n.n * round(b.coverage_amount * CASE n.kind WHEN 'combined' THEN 1.00 WHEN 'rainfall' THEN 0.75 ELSE 0.50 END, 2)) AS loss
  FROM book b JOIN n ON n.zone_id = b.zone_id GROUP BY ALL
), held AS (SELECT zone_id, count(*) AS policies, sum(weekly_premium) AS premium FROM book GROUP BY zone_id)
SELECT h.zone_id, CAST(w.week AS DATE) AS week_start, h.policies, CAST(h.premium AS DECIMAL(20,2)) AS premium,
       CAST(coalesce(l.claims, 0) AS BIGINT) AS claims, CAST(coalesce(l.loss, 0) AS DECIMAL(20,2)) AS loss
FROM held h CROSS JOIN weeks w LEFT JOIN loss l ON l.zone_id = h.zone_id AND l.week = w.week
