-- Each rider's newest live policy with whole days left and an urgency colour.
WITH live AS (
  SELECT * FROM policies
  WHERE status = 'active' AND end_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1
), d AS (
  SELECT *, CAST(trunc(epoch_us(CAST(end_date AS TIMESTAMP) AT TIME ZONE 'UTC' - TIMESTAMPTZ '2024-02-12 06:00:00+00') / 86400000000.0) AS INTEGER) AS days_left FROM live
)
SELECT user_id, id AS policy_id, policy_number, zone_id, coverage_amount, end_date, days_left,
       CASE WHEN days_left <= 1 THEN 'red' WHEN days_left <= 3 THEN 'yellow' ELSE 'green' END AS urgency
FROM d
