-- Riders by the week of their first policy, and who of them bought in each week since.
WITH p AS (
  SELECT user_id, CAST(date_trunc('week', start_date) AS DATE) AS week, weekly_premium FROM policies
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND start_date <= DATE '2024-02-12'
), j AS (SELECT user_id, min(week) AS joined_week FROM p GROUP BY user_id
), c AS (SELECT joined_week, count(*) AS riders FROM j GROUP BY joined_week
), g AS (SELECT joined_week, riders, CAST(unnest(generate_series(joined_week, DATE '2024-02-12', INTERVAL 7 DAY)) AS DATE) AS week FROM c)
SELECT g.joined_week, CAST(date_diff('day', g.joined_week, g.week) / 7 AS INTEGER) AS weeks_later, g.riders,
       count(DISTINCT p.user_id) AS buyers, CAST(coalesce(sum(p.weekly_premium), 0) AS DECIMAL(20,2)) AS premium
FROM g LEFT JOIN (p JOIN j USING (user_id)) ON j.joined_week = g.joined_week AND p.week = g.week
GROUP BY g.joined_week, g.week, g.riders
